-- uses: indicator_latest_upsert, first_region_lines
SELECT country, code, region, value AS gdp_usd_billion,
       count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT order_id) AS n_orders,
       coalesce(sum(price::DECIMAL(38, 2) * quantity), 0)::DECIMAL(38, 2) AS revenue
FROM first_region_lines
JOIN indicator_latest_upsert USING (code)
LEFT JOIN customers USING (country)
LEFT JOIN customer_orders USING (customer_id)
LEFT JOIN order_details USING (order_id)
LEFT JOIN products USING (product_id)
WHERE indicator = 'NGDPD' AND year = 2025 AND value > 100
GROUP BY ALL
