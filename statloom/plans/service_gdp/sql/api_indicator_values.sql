-- uses: payload_members, payload_entries, api_snapshot_decode
SELECT payload_id, key_1 AS indicator, key_2 AS code, TRY_CAST(key_3 AS BIGINT) AS year,
       TRY_CAST(value ->> '$' AS DOUBLE) AS value, run_id, fetched_at
FROM payload_entries JOIN payload_members USING (payload_id)
WHERE depth = 3 AND endpoint = 'values'
  AND payload_id IN (SELECT payload_id FROM api_snapshot_decode WHERE status = 'ok')
