-- The records and errors of every claimed file.
SELECT c.target_table, c.file_path, c.is_bulk, c.is_standing,
       count(line_number) AS rows_parsed, count(reason) AS error_count,
       min(line_number) FILTER (reason IS NOT NULL) AS first_error_line
FROM {{file_claims}} c LEFT JOIN {{csv_records}} r USING (target_table, file_path)
WHERE c.target_table <> 'EMPLOYEE_METADATA'
GROUP BY ALL
