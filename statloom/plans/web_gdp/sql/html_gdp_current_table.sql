-- uses: newest_accepted_pages, html_gdp_etl
SELECT * FROM newest_accepted_pages JOIN html_gdp_etl USING (page_id)
