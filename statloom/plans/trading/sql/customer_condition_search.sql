SELECT rule, customer_id, customer_name, city, country
FROM (SELECT *,
             country = 'Kethland' AS equal,
             country <> 'Ostrevia' AS not_equal,
             country IN ('Belmarun', 'Kethland', 'Druvania') AS in_list,
             country NOT IN ('Belmarun', 'Kethland', 'Druvania') AS not_in_list,
             country = 'Ostrevia' AND regexp_matches(customer_name, '^[MmGg]') AS and_group,
             country = 'Ostrevia' AND regexp_matches(customer_name, '^[Mm]')
                 OR regexp_matches(customer_name, '^[Aa]') AS and_or,
             city IS NULL AS city_null,
             city IS NOT NULL AS city_filled
      FROM customers)
UNPIVOT (passes FOR rule IN (equal, not_equal, in_list, not_in_list, and_group, and_or,
                             city_null, city_filled))
WHERE passes
