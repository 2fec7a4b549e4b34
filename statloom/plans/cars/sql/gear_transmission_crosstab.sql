SELECT gear, count(*) FILTER (am = 0) AS am_0, count(*) FILTER (am = 1) AS am_1
FROM car_specs
WHERE gear IS NOT NULL AND am IN (0, 1)
GROUP BY gear
