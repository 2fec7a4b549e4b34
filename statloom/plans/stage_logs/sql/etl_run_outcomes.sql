-- uses: stage_event_table
SELECT log_name, run_no,
       arg_min(ts, line_no) AS started_at,
       arg_max(ts, line_no) AS last_event_at,
       count(*) AS n_events,
       CASE WHEN bool_or(status = 'Failed') THEN 'failed'
            WHEN bool_or(stage = 'LOAD' AND status = 'Ended') THEN 'completed'
            ELSE 'unfinished' END AS outcome,
       first(stage ORDER BY line_no) FILTER (status = 'Failed') AS failed_stage,
       first(message ORDER BY line_no) FILTER (status = 'Failed') AS message,
       CASE WHEN NOT bool_or(stage = 'EXTRACT' AND status = 'Ended') THEN 'EXTRACT'
            WHEN NOT bool_or(stage = 'TRANSFORM' AND status = 'Ended') THEN 'TRANSFORM'
            WHEN NOT bool_or(stage = 'LOAD' AND status = 'Ended') THEN 'LOAD' END AS resume_stage
FROM stage_event_table
WHERE run_no > 0
GROUP BY log_name, run_no
