-- uses: accepted_country_rows
SELECT page_id,
       row_number() OVER (PARTITION BY page_id ORDER BY billions DESC NULLS LAST, row_no) - 1
           AS "index",
       country, region, numbers[1] AS gdp, numbers[2]::BIGINT AS year,
       billions AS gdp_usd_billion
FROM (SELECT *, round_even(numbers[1] / 1000 * 100, 0) / 100 AS billions
      FROM accepted_country_rows)
