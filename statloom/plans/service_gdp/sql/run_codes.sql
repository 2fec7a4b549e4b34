-- The GDP codes of each accepted run, and the first of the run's lists that holds them.
-- uses: last_fetches, payload_entries
WITH entries AS (
    FROM last_fetches JOIN payload_entries USING (payload_id) WHERE outcome = 'accepted'
), lists AS (
    SELECT run_id, key_1 AS code, min(endpoint) AS listed_in
    FROM entries WHERE endpoint <> 'values' GROUP BY ALL
)
SELECT *
FROM (SELECT run_id, payload_id, key_2 AS code
      FROM entries WHERE endpoint = 'values' AND depth = 2 AND key_1 = 'NGDPD')
LEFT JOIN lists USING (run_id, code)
