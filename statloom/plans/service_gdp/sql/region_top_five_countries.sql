-- uses: api_gdp_etl
SELECT run_id, year, region,
       row_number() OVER (
           PARTITION BY run_id, year, region ORDER BY gdp_usd_billion DESC NULLS LAST, "index"
       ) AS rank,
       country, gdp_usd_billion
FROM api_gdp_etl
QUALIFY rank <= 5
