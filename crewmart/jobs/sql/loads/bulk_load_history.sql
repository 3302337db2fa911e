SELECT file_path, target_table, rows_parsed, rows_parsed - error_count AS rows_loaded,
       error_count, first_error_line,
       CASE error_count WHEN 0 THEN 'LOADED' WHEN rows_parsed THEN 'LOAD_FAILED'
            ELSE 'PARTIALLY_LOADED' END AS load_status
FROM (
    SELECT file_path, target_table, rows_parsed, error_count, first_error_line
    FROM {{csv_file_counts}}
    WHERE is_bulk
    UNION ALL
    SELECT file_path, target_table, 1, if(json_valid(file_text), 0, 1), NULL
    FROM {{file_claims}}
    WHERE is_bulk AND target_table = 'EMPLOYEE_METADATA'
)
