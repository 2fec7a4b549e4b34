-- uses: html_gdp_over_100_report, html_region_top_five_mean
SELECT page_id, 'over_100' AS report, "index" AS position, country AS name,
       gdp_usd_billion AS value
FROM html_gdp_over_100_report
UNION ALL
SELECT page_id, 'region_top_five', row_number() OVER (PARTITION BY page_id ORDER BY region) - 1,
       region, avg_gdp_usd_billion
FROM html_region_top_five_mean
WHERE region IS NOT NULL
