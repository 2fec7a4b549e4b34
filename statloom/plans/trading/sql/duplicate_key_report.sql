WITH all_keys(table_name, key_columns, key_1, key_2) AS (
    SELECT 'customer_orders', 'order_id', order_id::VARCHAR, NULL::VARCHAR FROM customer_orders
    UNION ALL SELECT 'order_details', 'order_detail_id', order_detail_id, NULL FROM order_details
    UNION ALL SELECT 'order_details', 'order_id,product_id', order_id, product_id FROM order_details
    UNION ALL SELECT 'customers', 'customer_name,city', customer_name, city FROM customers
    UNION ALL SELECT 'country_regions', 'name', name, NULL FROM country_regions
    UNION ALL SELECT 'country_regions', 'alpha_3', alpha_3, NULL FROM country_regions
    UNION ALL SELECT 'api_payloads', 'payload_id', payload_id, NULL FROM api_payloads
)
SELECT table_name, key_columns, key_1, key_2, count(*) AS n_rows,
       if(key_1 IS NULL OR (key_2 IS NULL AND contains(key_columns, ',')), 'null_key', 'repeated')
           AS problem
FROM all_keys
GROUP BY ALL
HAVING n_rows > 1 OR problem = 'null_key'
