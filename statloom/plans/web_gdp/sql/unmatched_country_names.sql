-- DuckDB's edit distance counts bytes, so each pair is first respelt in single-byte characters.
-- uses: html_table_cells
WITH unmatched AS (
    SELECT expanded[1] AS name, count(*) AS n_rows, count(DISTINCT page_id) AS n_pages
    FROM html_table_cells JOIN gdp_pages USING (page_id)
    WHERE http_status = 200 AND expanded[1] IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM country_regions r WHERE r.name = expanded[1])
    GROUP BY ALL
), pairs AS (
    SELECT u.*, r.name AS suggestion, line_no,
           array_to_string(list_distinct(regexp_extract_all(u.name || r.name, '(?s).')), '')
               AS alphabet,
           array_to_string(list_transform(range(1, 128), lambda c: chr(c::INT)), '') AS bytes
    FROM unmatched u LEFT JOIN country_regions r ON r.name IS NOT NULL
)
SELECT name, n_rows, n_pages, suggestion,
       levenshtein(translate(name, alphabet, bytes), translate(suggestion, alphabet, bytes))
           AS distance
FROM pairs
QUALIFY row_number() OVER (PARTITION BY name ORDER BY distance, line_no) = 1
