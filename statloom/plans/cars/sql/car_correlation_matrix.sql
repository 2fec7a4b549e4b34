-- uses: car_measures_long
SELECT x_measure, y_measure, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM (SELECT a.variable AS x_measure, b.variable AS y_measure,
             a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
      FROM car_measures_long a JOIN car_measures_long b USING (row_no))
GROUP BY ALL
