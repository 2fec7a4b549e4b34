SELECT shipper_name, count(*) AS n_orders
FROM customer_orders LEFT JOIN shippers USING (shipper_id)
GROUP BY shipper_name
