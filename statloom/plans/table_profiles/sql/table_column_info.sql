WITH all_rows AS (
    SELECT 'car_specs' AS table_name, [*COLUMNS(*)] AS cells
        FROM (SELECT COLUMNS(*)::VARCHAR FROM car_specs)
    UNION ALL SELECT 'customers', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
    UNION ALL SELECT 'products', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNION ALL SELECT 'customer_orders', [*COLUMNS(*)]
        FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_orders)
    UNION ALL SELECT 'order_details', [*COLUMNS(*)]
        FROM (SELECT COLUMNS(*)::VARCHAR FROM order_details)
)
SELECT table_name, column_name, (ordinal_position - 1)::BIGINT AS position,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(c.data_type) END AS data_type,
       count(cells[ordinal_position])
           FILTER (c.data_type <> 'DOUBLE' OR cells[ordinal_position] NOT LIKE '%nan') AS n_filled,
       count(*) AS n_rows, max(len(cells)) AS n_columns
FROM all_rows JOIN information_schema.columns c USING (table_name)
GROUP BY ALL
