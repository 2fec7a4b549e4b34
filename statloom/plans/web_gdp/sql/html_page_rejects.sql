-- uses: page_tables, parsed_table_rows, first_region_lines
WITH first_faults AS (
    SELECT page_id, min(row_no) AS row_no,
           arg_min(coalesce(fault, 'unknown_country'), row_no) AS fault
    FROM parsed_table_rows LEFT JOIN first_region_lines ON country = expanded[1]
    WHERE row_no >= 0 AND (fault IS NOT NULL OR country IS NULL)
    GROUP BY page_id
), judged AS (
    SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                   WHEN markup IS NULL THEN 'no_table'
                   WHEN len(table_rows) <= 3 THEN 'no_rows'
                   ELSE fault END AS reason
    FROM page_tables LEFT JOIN first_faults USING (page_id)
)
SELECT page_id, url,
       if(reason IN ('http_error', 'no_table'), 'EXTRACT', 'TRANSFORM') AS stage,
       reason,
       CASE WHEN reason = fault THEN row_no END AS row_no
FROM judged
WHERE reason IS NOT NULL
