-- uses: payload_members, payload_entries, api_snapshot_decode
SELECT endpoint, key_1 AS code,
       first(value ->> 'label' ORDER BY fetched_at DESC, payload_id DESC) AS label,
       max(fetched_at) AS last_seen_at,
       count(*) AS n_payloads,
       count(DISTINCT value ->> 'label') AS n_labels
FROM payload_entries JOIN payload_members USING (payload_id)
WHERE depth = 1 AND endpoint IN ('groups', 'regions')
  AND payload_id IN (SELECT payload_id FROM api_snapshot_decode WHERE status = 'ok')
GROUP BY ALL
