-- The newest page of each address that isn't rejected.
-- uses: html_page_rejects
SELECT url, fetched_at, page_id
FROM gdp_pages
WHERE page_id NOT IN (SELECT page_id FROM html_page_rejects)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
