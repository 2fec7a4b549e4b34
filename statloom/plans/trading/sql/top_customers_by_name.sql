SELECT list, position, customer_id, customer_name, country
FROM (SELECT *, row_number() OVER (ORDER BY customer_id) AS "first",
             row_number() OVER (ORDER BY customer_name DESC NULLS LAST, customer_id) AS name_desc
      FROM customers WHERE country = 'Ostrevia')
UNPIVOT (position FOR list IN ("first", name_desc))
WHERE position <= 3
