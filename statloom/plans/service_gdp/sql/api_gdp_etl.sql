-- uses: run_codes, api_indicator_values
SELECT run_id, year,
       row_number() OVER (PARTITION BY run_id, year ORDER BY value DESC NULLS LAST, code, line_no)
           - 1 AS "index",
       code AS country,
       round_even(value * 100, 0) / 100 AS gdp_usd_billion,
       nullif(region, '') AS region
FROM run_codes
JOIN api_indicator_values USING (run_id, payload_id, code)
LEFT JOIN country_regions ON nullif(alpha_3, '') = code
WHERE listed_in IS NULL AND indicator = 'NGDPD'
