SELECT 'in' AS test, customer_id, customer_name FROM customers
WHERE customer_id IN (SELECT customer_id FROM customer_orders)
UNION ALL
SELECT 'no_order', customer_id, customer_name FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.customer_id = c.customer_id)
UNION ALL
SELECT 'not_in', customer_id, customer_name FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM customer_orders)
