WITH places AS (SELECT city, country FROM customers UNION ALL SELECT city, country FROM suppliers)
SELECT 'all' AS list, city, NULL::VARCHAR AS country FROM places
UNION ALL SELECT DISTINCT 'distinct', city, NULL FROM places
UNION ALL SELECT 'country_all', city, country FROM places WHERE country = 'Belmarun'
UNION ALL SELECT DISTINCT 'country_distinct', city, country FROM places WHERE country = 'Belmarun'
