-- uses: car_measures_long
SELECT variable AS measure, count(*) AS n_rows, count(value) AS n, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM car_measures_long
GROUP BY ALL
