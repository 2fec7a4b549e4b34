WITH appended AS (
    SELECT 3 AS step, supplier_id, supplier_name, city, country FROM suppliers
    UNION ALL BY NAME SELECT 4 AS step, * FROM suppliers
    UNION ALL BY NAME SELECT 5 AS step, supplier_id, supplier_name, city, country
                      FROM suppliers WHERE country = 'Belmarun'
)
SELECT * REPLACE (
    if(customer_id = min(customer_id) OVER (), 'Renamed Trading', customer_name) AS customer_name,
    if(customer_id = min(customer_id) OVER (), 'New Contact', contact_name) AS contact_name)
FROM customers
QUALIFY customer_id < max(customer_id) OVER ()
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM customers)
           + row_number() OVER (ORDER BY step, supplier_id),
       supplier_name, contact_name, address, city, postal_code, country
FROM appended
