WITH lines AS (
    SELECT DISTINCT * FROM etl_log_lines
), parsed AS (
    SELECT log_name, line_no,
           unnest(regexp_extract(
               line, '^(\S{20}), \[(EXTRACT|TRANSFORM|LOAD)\] (Started|Ended|Failed)$',
               ['stamp', 'stage', 'status']))
    FROM lines
), timed AS (
    SELECT *, try_strptime(stamp, '%Y-%b-%d-%H-%M-%S') AS ts FROM parsed
)
SELECT e.log_name, e.line_no,
       count(*) FILTER (stage = 'EXTRACT' AND status = 'Started')
           OVER (PARTITION BY e.log_name ORDER BY e.line_no) AS run_no,
       ts, stage, status,
       CASE WHEN status = 'Failed' AND starts_with(after.line, chr(9))
            THEN substr(after.line, 2) END AS message
FROM timed e
LEFT JOIN lines after ON after.log_name = e.log_name AND after.line_no = e.line_no::HUGEINT + 1
WHERE strftime(ts, '%Y-%b-%d-%H-%M-%S') = stamp
