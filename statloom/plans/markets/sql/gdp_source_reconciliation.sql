-- uses: html_gdp_etl, api_indicator_values, first_region_lines
WITH scraped AS (
    SELECT page_id, "index", country, code, year, gdp / 1000 AS page_billion, fetched_at
    FROM html_gdp_etl JOIN gdp_pages USING (page_id) JOIN first_region_lines USING (country)
    WHERE gdp IS NOT NULL AND year IS NOT NULL
), reported AS (
    SELECT * FROM api_indicator_values
    WHERE indicator = 'NGDPD' AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code, year, fetched_at ORDER BY payload_id DESC) = 1
)
SELECT s.* EXCLUDE (fetched_at), payload_id, value AS api_billion,
       page_billion / nullif(value, 0) AS ratio
FROM scraped s
ASOF LEFT JOIN reported r ON s.code = r.code AND s.year = r.year AND s.fetched_at >= r.fetched_at
