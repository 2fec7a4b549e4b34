-- uses: html_gdp_all_sources, parsed_table_rows
SELECT page_id, source_no, n_figures, listed_total,
       CASE WHEN fault IS NULL THEN numbers[2 * source_no - 1] END AS stated_total,
       listed_total / nullif(stated_total, 0) AS ratio
FROM (SELECT page_id, source_no, count(gdp) AS n_figures, sum(gdp) AS listed_total
      FROM html_gdp_all_sources GROUP BY ALL)
JOIN parsed_table_rows USING (page_id)
WHERE row_no = -1
