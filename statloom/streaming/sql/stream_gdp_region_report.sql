-- uses: newest_accepted_pages, html_region_top_five_mean
SELECT url, region, page_id, fetched_at, n_countries, avg_gdp_usd_billion
FROM newest_accepted_pages JOIN html_region_top_five_mean USING (page_id)
