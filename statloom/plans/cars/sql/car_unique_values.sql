SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY min(row_no)) - 1 AS position,
       value, min(row_no) AS first_row_no, count(*) AS n_cars,
       count(value) OVER (PARTITION BY column_name) AS n_distinct
FROM car_specs UNPIVOT INCLUDE NULLS (value FOR column_name IN (gear, am))
GROUP BY column_name, value
