-- uses: customer_region_ranks
SELECT region, count(*) AS n_customers, arg_min(customer_id, rank) AS top_customer_id,
       avg(revenue)::DOUBLE AS avg_revenue
FROM customer_region_ranks
WHERE rank <= 5
GROUP BY region
