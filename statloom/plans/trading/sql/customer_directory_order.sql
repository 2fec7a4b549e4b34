SELECT customer_id, customer_name, city, country,
       row_number() OVER (ORDER BY country NULLS FIRST, customer_name DESC NULLS LAST, customer_id)
           - 1 AS country_position,
       row_number() OVER (ORDER BY coalesce(city, country) NULLS FIRST, customer_id)
           - 1 AS place_position
FROM customers
