-- uses: stage_event_table
SELECT *, n_failed >= 3 AND 5 * n_failed >= n_started AS alert
FROM (SELECT ts::DATE AS day, stage,
             count(*) FILTER (status = 'Started') AS n_started,
             count(*) FILTER (status = 'Ended') AS n_ended,
             count(*) FILTER (status = 'Failed') AS n_failed
      FROM stage_event_table GROUP BY ALL)
