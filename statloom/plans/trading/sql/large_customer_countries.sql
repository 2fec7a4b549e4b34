SELECT country, count(*) AS n_customers,
       row_number() OVER (ORDER BY count(*) DESC, country NULLS FIRST) AS position,
       (SELECT count(DISTINCT country) FROM customers) AS n_countries
FROM customers
GROUP BY country
HAVING count(*) > 5
