-- uses: html_gdp_etl
SELECT page_id, region, count(*) AS n_countries, avg(gdp_usd_billion) AS avg_gdp_usd_billion
FROM (SELECT * FROM html_gdp_etl
      QUALIFY row_number() OVER (PARTITION BY page_id, region ORDER BY gdp DESC NULLS LAST) <= 5)
GROUP BY ALL
