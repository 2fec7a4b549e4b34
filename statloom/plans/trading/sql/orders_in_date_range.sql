SELECT * FROM customer_orders
WHERE order_date BETWEEN TIMESTAMP '1996-07-01' AND TIMESTAMP '1996-07-31'
