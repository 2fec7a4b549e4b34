-- uses: car_measures_long
WITH points AS (
    SELECT a.variable AS x_measure, b.variable AS y_measure, a.value AS x, b.value AS y
    FROM car_measures_long a JOIN car_measures_long b USING (row_no)
    WHERE a.variable || ' ' || b.variable IN ('cyl hp', 'mpg hp', 'vs qsec', 'wt drat')
      AND a.value IS NOT NULL AND b.value IS NOT NULL
), ranges AS (
    SELECT x_measure, y_measure,
           min(x) - if(min(x) = max(x), 0.5, 0) AS x_lo,
           max(x) + if(min(x) = max(x), 0.5, 0) AS x_hi,
           min(y) - if(min(y) = max(y), 0.5, 0) AS y_lo,
           max(y) + if(min(y) = max(y), 0.5, 0) AS y_hi
    FROM points GROUP BY ALL
), edges AS (
    SELECT x_measure, y_measure,
           list_transform(range(10), lambda i: i * ((x_hi - x_lo) / 10) + x_lo) AS x_edges,
           list_transform(range(10), lambda i: i * ((y_hi - y_lo) / 10) + y_lo) AS y_edges
    FROM ranges
), binned AS (
    SELECT *, len(list_filter(x_edges[2:], lambda edge: edge <= x)) AS x_bin,
              len(list_filter(y_edges[2:], lambda edge: edge <= y)) AS y_bin
    FROM points JOIN edges USING (x_measure, y_measure)
)
SELECT x_measure, y_measure, x_bin, y_bin, x_edges[x_bin + 1] AS x_low,
       y_edges[y_bin + 1] AS y_low, count(*) AS n
FROM binned
GROUP BY ALL
