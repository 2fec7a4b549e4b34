WITH unmatched(child_table, child_column, child_id, parent_table, missing_id) AS (
    SELECT 'products', 'supplier_id', product_id, 'suppliers', supplier_id
        FROM products ANTI JOIN suppliers USING (supplier_id)
    UNION ALL SELECT 'customer_orders', 'customer_id', order_id, 'customers', customer_id
        FROM customer_orders ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'customer_orders', 'employee_id', order_id, 'employees', employee_id
        FROM customer_orders ANTI JOIN employees USING (employee_id)
    UNION ALL SELECT 'customer_orders', 'shipper_id', order_id, 'shippers', shipper_id
        FROM customer_orders ANTI JOIN shippers USING (shipper_id)
    UNION ALL SELECT 'order_details', 'order_id', order_detail_id, 'customer_orders', order_id
        FROM order_details ANTI JOIN customer_orders USING (order_id)
    UNION ALL SELECT 'order_details', 'product_id', order_detail_id, 'products', product_id
        FROM order_details ANTI JOIN products USING (product_id)
)
SELECT * FROM unmatched WHERE missing_id IS NOT NULL
