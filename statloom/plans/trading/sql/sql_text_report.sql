SELECT order_id, customer_id AS id, customer_name AS customer, order_date AS ordered_at
FROM customers JOIN customer_orders USING (customer_id)
WHERE country = 'Ostrevia' AND regexp_matches(customer_name, '^[LRWlrw]')
