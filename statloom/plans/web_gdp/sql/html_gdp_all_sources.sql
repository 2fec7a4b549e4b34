-- uses: accepted_country_rows, html_table_headers
SELECT r.page_id, row_no, source_no, source, country, region,
       numbers[2 * source_no - 1] AS gdp, numbers[2 * source_no]::BIGINT AS year
FROM (SELECT *, unnest(range(1, 4)) AS source_no FROM accepted_country_rows) r
LEFT JOIN html_table_headers h ON h.page_id = r.page_id AND position = 2 * source_no - 1
