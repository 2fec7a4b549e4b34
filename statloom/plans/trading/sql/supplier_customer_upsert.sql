WITH used AS (
    SELECT *, supplier_name AS customer_name FROM suppliers
    WHERE supplier_name IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL
    QUALIFY supplier_id = max(supplier_id) OVER (PARTITION BY supplier_name, city, country)
)
SELECT c.* REPLACE (
    if(supplier_id IS NULL, c.contact_name, s.contact_name) AS contact_name,
    if(supplier_id IS NULL, c.address, s.address) AS address,
    if(supplier_id IS NULL, c.postal_code, s.postal_code) AS postal_code)
FROM customers c LEFT JOIN used s USING (customer_name, city, country)
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM customers)
           + row_number() OVER (ORDER BY supplier_id),
       customer_name, contact_name, address, city, postal_code, country
FROM used ANTI JOIN customers USING (customer_name, city, country)
