-- uses: page_tables, fragment_texts
SELECT page_id, url, fetched_at, whole AS table_text
FROM page_tables JOIN fragment_texts USING (markup)
WHERE http_status = 200
