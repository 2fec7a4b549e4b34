-- The text of every distinct table, cell and link: whole, and cleaned as a cell.
-- Knows only the most common named entities.
-- uses: page_tables
WITH fragments AS (
    SELECT markup, markup AS kept FROM page_tables
    UNION
    SELECT part, regexp_replace(part, '(?s)<sup(?:\s[^>]*)?>.*?</sup>', '', 'g')
    FROM page_tables,
         unnest(regexp_extract_all(markup, '(?s)<t[dh](?:\s[^>]*)?>.*?</t[dh]>')
                || regexp_extract_all(markup, '(?s)<a(?:\s[^>]*)?>.*?</a>')) AS parts(part)
), decoded AS (
    SELECT markup,
           array_to_string(list_transform(
               regexp_extract_all(regexp_replace(kept, '<[^>]*>', '', 'g'), '&#?\w+;|&|[^&]+'),
               lambda piece: CASE
                   WHEN regexp_full_match(piece, '&#(\d+|x[0-9a-fA-F]+);')
                       THEN chr(('0' || piece[3:-2])::INT)
                   ELSE coalesce(
                       MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': '''',
                            '&nbsp;': chr(160), '&ndash;': chr(8211), '&mdash;': chr(8212)}[piece],
                       piece)
               END), '') AS whole
    FROM fragments
)
SELECT markup,
       coalesce(whole, '') AS whole,
       regexp_replace(coalesce(whole, ''), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
           AS cleaned
FROM decoded
