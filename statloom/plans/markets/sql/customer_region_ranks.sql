-- uses: first_region_lines
SELECT region, customer_id, sum(price::DECIMAL(38, 2) * quantity)::DECIMAL(38, 2) AS revenue,
       row_number() OVER (PARTITION BY region ORDER BY revenue DESC, customer_id) AS rank
FROM order_details
JOIN products USING (product_id)
JOIN customer_orders USING (order_id)
JOIN customers USING (customer_id)
LEFT JOIN first_region_lines USING (country)
WHERE price IS NOT NULL AND quantity IS NOT NULL
GROUP BY region, customer_id
