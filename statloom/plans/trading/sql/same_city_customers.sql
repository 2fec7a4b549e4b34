SELECT city, customer_id, customer_name,
       row_number() OVER (PARTITION BY city ORDER BY customer_id) AS place_in_city,
       count(*) OVER (PARTITION BY city) - 1 AS n_partners
FROM customers
WHERE city IS NOT NULL
QUALIFY n_partners > 0
