-- uses: stage_event_table
WITH timings AS (
    SELECT log_name, stage, date_diff('second', ts, lead(ts) OVER log) AS seconds
    FROM stage_event_table
    WINDOW log AS (PARTITION BY log_name ORDER BY line_no)
    QUALIFY status = 'Started' AND lead(status) OVER log = 'Ended' AND lead(stage) OVER log = stage
)
SELECT log_name, stage, count(*) AS n_timings, min(seconds) AS min_seconds,
       median(seconds)::DOUBLE AS median_seconds, max(seconds) AS max_seconds
FROM timings
GROUP BY ALL
