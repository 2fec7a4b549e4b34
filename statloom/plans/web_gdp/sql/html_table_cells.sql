-- uses: parsed_table_rows
SELECT page_id, row_no, cells, expanded FROM parsed_table_rows WHERE row_no >= 0
