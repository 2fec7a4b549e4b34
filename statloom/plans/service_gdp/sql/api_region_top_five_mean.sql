-- uses: region_top_five_countries
SELECT run_id, year, region, count(*) AS n_countries, avg(gdp_usd_billion) AS avg_gdp_usd_billion
FROM region_top_five_countries
GROUP BY ALL
