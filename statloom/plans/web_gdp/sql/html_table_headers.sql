-- uses: page_tables, fragment_texts
WITH headers AS (
    SELECT page_id,
           list_transform(
               list_filter(table_rows, lambda r:
                   regexp_matches(r, '^<tr[^>]*\sclass="([^"]*\s)?static-row-header[\s"]')),
               lambda r: regexp_extract_all(r, '(?s)<th(?:\s[^>]*)?>.*?</th>')) AS headings
    FROM page_tables
), spanned AS (
    SELECT page_id,
           [headings[1][1]] || headings[2] AS names,
           [NULL] || flatten(list_transform(headings[1][2:], lambda th: repeat(
               [regexp_extract(regexp_replace(th, '(?s)<sup(?:\s[^>]*)?>.*?</sup>', '', 'g'),
                               '(?s)<a(?:\s[^>]*)?>.*?</a>')],
               greatest(TRY_CAST(regexp_extract(th, '^<th[^>]*\scolspan="(\d+)"', 1) AS INT), 1)
           ))) AS links
    FROM headers
    WHERE len(headings) >= 2
)
SELECT page_id, position, link.cleaned AS source, heading.cleaned AS name
FROM (SELECT *, unnest(range(len(names))) AS position FROM spanned)
LEFT JOIN fragment_texts link ON link.markup = links[position + 1]
LEFT JOIN fragment_texts heading ON heading.markup = names[position + 1]
