-- uses: api_indicator_values
SELECT indicator, code, year, value, payload_id, fetched_at,
       min(fetched_at) OVER (PARTITION BY indicator, code, year) AS first_seen_at
FROM api_indicator_values
QUALIFY row_number() OVER (
    PARTITION BY indicator, code, year ORDER BY fetched_at DESC, payload_id DESC) = 1
