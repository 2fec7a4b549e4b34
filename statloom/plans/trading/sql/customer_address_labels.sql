SELECT customer_id, customer_name,
       address || ', ' || postal_code || ' ' || city || ', ' || country AS label,
       CASE WHEN label IS NOT NULL THEN list_sum(list_transform(
           [address, postal_code, city, country],
           lambda field: coalesce(TRY_CAST(
               regexp_extract(field, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1)
               AS DOUBLE), 0)))
       END AS numeric_sum
FROM customers
