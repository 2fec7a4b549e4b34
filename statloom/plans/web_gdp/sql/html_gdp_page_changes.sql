-- uses: html_gdp_etl
WITH steps AS (
    SELECT page_id,
           lag(page_id) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS previous_page_id
    FROM gdp_pages
    WHERE page_id IN (SELECT page_id FROM html_gdp_etl)
    QUALIFY previous_page_id IS NOT NULL
), figures AS (
    SELECT * FROM html_gdp_etl
    QUALIFY row_number() OVER (PARTITION BY page_id, country ORDER BY "index") = 1
), earlier AS (
    SELECT s.*, country, gdp, year FROM steps s JOIN figures f ON f.page_id = s.previous_page_id
), later AS (
    SELECT s.*, country, gdp, year FROM steps s JOIN figures f ON f.page_id = s.page_id
)
SELECT page_id, country, previous_page_id,
       CASE WHEN e.country IS NULL THEN 'added' WHEN l.country IS NULL THEN 'removed'
            ELSE 'revised' END AS change,
       e.gdp AS old_gdp, l.gdp AS new_gdp, e.year AS old_year, l.year AS new_year
FROM earlier e FULL JOIN later l USING (page_id, previous_page_id, country)
WHERE change <> 'revised' OR e.gdp IS DISTINCT FROM l.gdp OR e.year IS DISTINCT FROM l.year
