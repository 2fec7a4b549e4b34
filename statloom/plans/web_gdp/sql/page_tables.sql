-- Each page with the inner markup of its GDP table, and that table's rows.
WITH found AS (
    SELECT * EXCLUDE (html),
           list_filter(
               regexp_extract_all(html, '(?s)<table(?:\s[^>]*)?>.*?</table>'),
               lambda t: list_has_all(
                   regexp_split_to_array(
                       regexp_extract(t, '^<table[^>]*\sclass="([^"]*)"', 1), '\s+'),
                   ['wikitable', 'sortable']))[1] AS markup
    FROM gdp_pages
)
SELECT *, regexp_extract_all(markup, '(?s)<tr(?:\s[^>]*)?>.*?</tr>') AS table_rows
FROM found
