-- uses: last_fetches, run_codes
WITH outcomes AS (
    SELECT DISTINCT run_id, coalesce(outcome, 'missing_endpoint') AS outcome
    FROM api_payloads LEFT JOIN last_fetches USING (run_id)
), classed AS (
    SELECT run_id,
           coalesce(listed_in, if(code IN (SELECT alpha_3 FROM country_regions WHERE alpha_3 <> ''),
                                  'matched', 'unmatched')) AS class
    FROM run_codes
), counts AS (
    SELECT run_id, count(class) AS n_codes,
           count(*) FILTER (class = 'groups') AS n_groups,
           count(*) FILTER (class = 'regions') AS n_regions,
           count(*) FILTER (class = 'matched') AS n_matched,
           count(*) FILTER (class = 'unmatched') AS n_unmatched
    FROM outcomes LEFT JOIN classed USING (run_id)
    WHERE outcome = 'accepted'
    GROUP BY run_id
)
SELECT * FROM outcomes LEFT JOIN counts USING (run_id)
