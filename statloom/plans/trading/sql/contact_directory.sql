SELECT 'Customer' AS type, contact_name, city, country FROM customers
UNION
SELECT 'Supplier', contact_name, city, country FROM suppliers
