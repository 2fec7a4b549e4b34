-- uses: html_gdp_etl
SELECT *, printf('%.2f', gdp_usd_billion) AS gdp_text
FROM html_gdp_etl
WHERE gdp_usd_billion > 100
