SELECT order_date::DATE AS day, category_id, count(*) AS n_lines,
       sum(price::DECIMAL(38, 2) * quantity)::DECIMAL(38, 2) AS revenue
FROM order_details LEFT JOIN customer_orders USING (order_id) LEFT JOIN products USING (product_id)
GROUP BY ALL
