-- uses: api_indicator_values
WITH marked AS (
    SELECT *,
           row_number() OVER series = 1 OR value IS DISTINCT FROM lag(value) OVER series AS starts
    FROM api_indicator_values
    WINDOW series AS (PARTITION BY indicator, code, year ORDER BY fetched_at, payload_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (
                  PARTITION BY indicator, code, year ORDER BY fetched_at, payload_id) AS version
    FROM marked
)
SELECT indicator, code, year, version, min(value) AS value, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY indicator, code, year ORDER BY version) AS valid_to,
       count(*) AS n_payloads
FROM numbered
GROUP BY indicator, code, year, version
