SELECT rule, product_id, product_name, category_id, price
FROM (SELECT *,
             price BETWEEN 10 AND 20 AS price_between,
             price NOT BETWEEN 10 AND 20 AS price_outside,
             price BETWEEN 10 AND 20 AND category_id IN (1, 2, 3) AS price_and_category,
             product_name BETWEEN 'Car' AND 'Moz' AS name_between,
             product_name NOT BETWEEN 'Car' AND 'Che' AS name_outside
      FROM products)
UNPIVOT (passes FOR rule IN (price_between, price_outside, price_and_category, name_between,
                             name_outside))
WHERE passes
