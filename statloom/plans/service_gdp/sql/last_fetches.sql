-- The last answer of each run and endpoint, with the run's outcome.
-- uses: payload_members, payload_entries, api_snapshot_decode
WITH chosen AS (
    SELECT run_id, payload_id, m.endpoint, status,
           m.endpoint = 'values'
               AND payload_id IN (SELECT payload_id FROM payload_entries WHERE key_1 = 'NGDPD')
               AS has_gdp
    FROM payload_members m JOIN api_snapshot_decode USING (payload_id)
    WHERE m.endpoint IN ('values', 'groups', 'regions')
    QUALIFY row_number() OVER (
        PARTITION BY run_id, m.endpoint ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT run_id, payload_id, endpoint,
       CASE WHEN count(*) OVER run < 3 THEN 'missing_endpoint'
            WHEN bool_or(status <> 'ok') OVER run THEN 'bad_payload'
            WHEN NOT bool_or(has_gdp) OVER run THEN 'no_indicator'
            ELSE 'accepted' END AS outcome
FROM chosen
WINDOW run AS (PARTITION BY run_id)
