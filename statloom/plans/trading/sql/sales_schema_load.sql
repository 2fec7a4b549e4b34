WITH all_rows AS (
    SELECT 'customers' AS table_name, [*COLUMNS(*)] AS cells
        FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
    UNION ALL SELECT 'suppliers', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM suppliers)
    UNION ALL SELECT 'employees', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM employees)
    UNION ALL SELECT 'shippers', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM shippers)
    UNION ALL SELECT 'products', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNION ALL SELECT 'customer_orders', [*COLUMNS(*)]
        FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_orders)
    UNION ALL SELECT 'order_details', [*COLUMNS(*)]
        FROM (SELECT COLUMNS(*)::VARCHAR FROM order_details)
)
SELECT table_name, count(*) AS n_rows, max(len(cells)) AS n_columns,
       sum(len(cells) - list_count(cells))::BIGINT AS null_cells,
       sum(len(list_filter(cells, lambda cell: cell = '')))::BIGINT AS empty_cells,
       max(cells[1]::BIGINT) + 1 AS next_id
FROM all_rows
GROUP BY table_name
