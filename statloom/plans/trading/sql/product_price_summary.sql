SELECT if(grouping(category_id) = 1, 'all', 'category') AS scope, category_id,
       count(*) AS n_products, count(price) AS n_priced, count(DISTINCT supplier_id) AS n_suppliers,
       min(price) AS min_price, max(price) AS max_price, sum(price) AS total_price,
       avg(price)::DOUBLE AS avg_price
FROM products
GROUP BY ROLLUP (category_id)
