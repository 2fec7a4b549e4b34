SELECT c.customer_id, order_id, customer_name
FROM customers c FULL JOIN customer_orders o ON o.customer_id = c.customer_id
