SELECT d.* REPLACE (if(quantity > 100, 100, quantity) AS quantity)
FROM order_details d LEFT JOIN customer_orders o ON o.order_id = d.order_id
WHERE (quantity <= 0 OR order_date < TIMESTAMP '1996-07-01') IS NOT TRUE
