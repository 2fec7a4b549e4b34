-- uses: car_correlation_matrix
SELECT x_measure AS measure, y_measure AS partner, n, r,
       row_number() OVER (PARTITION BY x_measure ORDER BY abs(r) DESC, y_measure) AS rank
FROM car_correlation_matrix
WHERE x_measure <> y_measure AND r IS NOT NULL
QUALIFY rank <= 3
