SELECT 'lines' AS statement,
       row_number() OVER (ORDER BY quantity DESC NULLS LAST, order_detail_id) - 1 AS position,
       order_detail_id AS id, quantity AS value
FROM order_details
UNION ALL
SELECT 'counts', row_number() OVER (ORDER BY count(*) DESC, customer_id NULLS FIRST) - 1,
       customer_id, count(*)
FROM customer_orders
GROUP BY customer_id
UNION ALL
SELECT 'places',
       row_number() OVER (
           ORDER BY coalesce(city, country) NULLS FIRST, customer_name DESC NULLS LAST, order_id) - 1,
       order_id, customer_id
FROM customer_orders JOIN customers USING (customer_id)
