SELECT supplier_id, product_id, product_name, price AS max_price
FROM products
QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY price DESC NULLS LAST, product_id) = 1
