WITH cars AS (FROM car_specs WHERE gear IS NOT NULL AND am IS NOT NULL)
SELECT gear, am, count(row_no) AS n_cars, row_number() OVER (ORDER BY gear, am) - 1 AS position
FROM (SELECT gear, unnest((SELECT list(DISTINCT am) FROM cars)) AS am
      FROM (SELECT DISTINCT gear FROM cars))
LEFT JOIN cars USING (gear, am)
GROUP BY gear, am
