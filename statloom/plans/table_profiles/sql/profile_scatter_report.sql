-- uses: car_measures_long, car_correlation_matrix
WITH strongest AS (
    SELECT x_measure, y_measure,
           ['mpg', 'cyl', 'disp', 'hp', 'drat', 'wt', 'qsec', 'vs', 'am', 'gear', 'carb', 'wheels']
               AS measures,
           list_position(measures, x_measure) AS i, list_position(measures, y_measure) AS j
    FROM car_correlation_matrix
    WHERE i < j AND r IS NOT NULL
    ORDER BY abs(r) DESC, i, j
    LIMIT 2
), points (table_name, x_column, y_column, x, y) AS (
    FROM (SELECT 'car_specs', x_measure, y_measure, a.value AS x, b.value AS y
          FROM strongest
          JOIN car_measures_long a ON a.variable = x_measure
          JOIN car_measures_long b ON b.variable = y_measure AND b.row_no = a.row_no
          UNION ALL
          SELECT 'lineitem', 'l_quantity', 'l_extendedprice', l_quantity, l_extendedprice
          FROM lineitem
          UNION ALL
          SELECT 'lineitem', 'l_discount', 'l_tax', l_discount, l_tax FROM lineitem)
    WHERE isfinite(x) AND isfinite(y)
), ranges AS (
    SELECT table_name, x_column, y_column,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r,
           min(x) - if(min(x) = max(x), 0.5, 0) AS x_lo,
           max(x) + if(min(x) = max(x), 0.5, 0) AS x_hi,
           min(y) - if(min(y) = max(y), 0.5, 0) AS y_lo,
           max(y) + if(min(y) = max(y), 0.5, 0) AS y_hi
    FROM points GROUP BY ALL
), edges AS (
    SELECT table_name, x_column, y_column, r,
           list_transform(range(10), lambda i: i * ((x_hi - x_lo) / 10) + x_lo) AS x_edges,
           list_transform(range(10), lambda i: i * ((y_hi - y_lo) / 10) + y_lo) AS y_edges
    FROM ranges
), binned AS (
    SELECT *, len(list_filter(x_edges[2:], lambda edge: edge <= x)) AS x_bin,
              len(list_filter(y_edges[2:], lambda edge: edge <= y)) AS y_bin
    FROM points JOIN edges USING (table_name, x_column, y_column)
)
SELECT table_name, x_column, y_column, r, x_bin, y_bin, x_edges[x_bin + 1] AS x_low,
       y_edges[y_bin + 1] AS y_low, count(*) AS n
FROM binned
GROUP BY ALL
