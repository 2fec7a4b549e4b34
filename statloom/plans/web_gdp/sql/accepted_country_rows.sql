-- The country rows of all pages that aren't rejected, with their regions.
-- uses: parsed_table_rows, html_page_rejects, first_region_lines
SELECT page_id, row_no, country, region, numbers
FROM parsed_table_rows JOIN first_region_lines ON country = expanded[1]
WHERE row_no >= 0 AND page_id NOT IN (SELECT page_id FROM html_page_rejects)
