-- uses: api_gdp_etl
SELECT *, format('{:,.2f}', gdp_usd_billion) AS gdp_text
FROM api_gdp_etl
WHERE gdp_usd_billion > 100
