-- Every table row with its cells, values, numbers and fault. The first country row has number 0.
-- uses: page_tables, fragment_texts
WITH numbered AS (
    SELECT page_id,
           generate_subscripts(table_rows, 1) - 4 AS row_no,
           regexp_extract_all(unnest(table_rows), '(?s)<t[dh](?:\s[^>]*)?>.*?</t[dh]>') AS markups
    FROM page_tables
), texts AS (
    SELECT page_id, row_no, list(cleaned ORDER BY place) AS cells
    FROM (SELECT page_id, row_no, generate_subscripts(markups, 1) AS place,
                 unnest(markups) AS markup
          FROM numbered)
    JOIN fragment_texts USING (markup)
    GROUP BY ALL
), widened AS (
    SELECT page_id, row_no, coalesce(cells, []) AS cells,
           flatten(list_transform(coalesce(cells, []), lambda cell:
               CASE cell WHEN '' THEN [] WHEN '—' THEN [NULL, NULL] ELSE [cell] END)) AS expanded
    FROM numbered LEFT JOIN texts USING (page_id, row_no)
), parsed AS (
    SELECT *,
           list_transform(expanded[2:], lambda v: replace(v, ',', '')) AS digits,
           list_transform(digits, lambda v: TRY_CAST(v AS DOUBLE)) AS numbers
    FROM widened
)
SELECT * EXCLUDE (digits),
       CASE WHEN len(expanded) <> 7 THEN 'bad_width'
            WHEN len(list_filter(digits, lambda v: NOT regexp_full_match(v, '-?\d+(\.\d+)?'))) > 0
              OR len(list_filter([numbers[2], numbers[4], numbers[6]],
                                 lambda y: y <> floor(y) OR y < 0 OR y > 9999)) > 0
                THEN 'bad_number'
       END AS fault
FROM parsed
