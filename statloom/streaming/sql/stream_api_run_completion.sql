WITH landings AS (
    SELECT run_id, endpoint, min(fetched_at) AS landed_at
    FROM api_payloads
    WHERE payload IS NOT NULL AND endpoint IN ('values', 'groups', 'regions')
    GROUP BY ALL
), completions AS (
    SELECT run_id, max(landed_at) AS completed_at FROM landings GROUP BY run_id HAVING count(*) = 3
)
SELECT run_id, count(DISTINCT payload_id) AS n_payloads, min(fetched_at) AS started_at,
       completed_at IS NOT NULL AS complete, completed_at
FROM api_payloads LEFT JOIN completions USING (run_id)
GROUP BY ALL
