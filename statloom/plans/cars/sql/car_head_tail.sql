SELECT 'head' AS side, row_number() OVER (ORDER BY row_no) AS position, *
FROM (FROM car_specs ORDER BY row_no LIMIT 5)
UNION ALL
SELECT 'tail', row_number() OVER (ORDER BY row_no), *
FROM (FROM car_specs ORDER BY row_no DESC LIMIT 5)
