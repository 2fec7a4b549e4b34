-- uses: car_measures_long
WITH ranges AS (
    SELECT variable,
           min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
           max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM car_measures_long WHERE value IS NOT NULL GROUP BY variable
), bins AS (
    SELECT variable AS measure, bin, bin * ((hi - lo) / 10) + lo AS bin_low,
           if(bin = 9, hi, (bin + 1) * ((hi - lo) / 10) + lo) AS bin_high
    FROM (SELECT *, unnest(range(10)) AS bin FROM ranges)
)
SELECT measure, bin, bin_low, bin_high, count(value) AS n
FROM bins LEFT JOIN car_measures_long
    ON variable = measure AND value >= bin_low AND (value < bin_high OR bin = 9)
GROUP BY ALL
