SELECT 'own_any_10' AS test, product_id, product_name FROM products
WHERE product_id IN (SELECT product_id FROM order_details WHERE quantity = 10)
UNION ALL
SELECT 'own_all_10', product_id, product_name FROM products
WHERE product_id IN (SELECT product_id FROM order_details
                     GROUP BY product_id HAVING min(quantity) = 10 AND max(quantity) = 10)
UNION ALL
SELECT 'global_any_10', product_id, product_name FROM products
WHERE EXISTS (SELECT 1 FROM order_details WHERE quantity = 10)
UNION ALL
SELECT 'global_any_over_1000', product_id, product_name FROM products
WHERE EXISTS (SELECT 1 FROM order_details WHERE quantity > 1000)
