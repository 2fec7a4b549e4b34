SELECT order_id, order_date, customer_name, shipper_name
FROM customer_orders JOIN customers USING (customer_id) JOIN shippers USING (shipper_id)
