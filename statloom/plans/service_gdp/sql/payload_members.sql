-- Each distinct answer with its inner text and the member named like its endpoint.
WITH unquoted AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload) = 'VARCHAR' THEN payload ->> '$' END
           END AS body
    FROM api_payloads
)
SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '/' || endpoint) END AS member
FROM unquoted
