SELECT 'full' AS backup, * FROM customers
UNION ALL BY NAME SELECT 'names' AS backup, customer_name FROM customers
UNION ALL BY NAME SELECT 'country' AS backup, * FROM customers WHERE country = 'Belmarun'
UNION ALL BY NAME SELECT 'with_orders' AS backup, customer_name, order_id
                  FROM customers LEFT JOIN customer_orders USING (customer_id)
