WITH requests (request_no, target_table, pattern, on_error) AS (VALUES
    (1::BIGINT, 'ATTENDANCE', '.*attendance.*[.]csv', 'SKIP_FILE'),
    (2, 'ATTENDANCE', '.*attendance.*[.]csv', 'CONTINUE'),
    (3, 'PERFORMANCE_REVIEW', '.*performance_review.*[.]csv', 'CONTINUE'),
    (4, 'PERFORMANCE_REVIEW', '.*performance.*[.]csv', 'SKIP_FILE')
), matched AS (
    SELECT *, on_error = 'SKIP_FILE' AND error_count > 0 AS file_skipped
    FROM requests JOIN {{csv_file_counts}} USING (target_table)
    WHERE regexp_full_match(file_path, pattern)
)
SELECT request_no, target_table, on_error, file_path, rows_parsed, error_count,
       if(file_skipped, 0, rows_parsed - error_count) AS rows_loaded, file_skipped
FROM matched m
WHERE NOT EXISTS (
    FROM matched earlier
    WHERE earlier.request_no < m.request_no AND NOT earlier.file_skipped
      AND earlier.target_table = m.target_table AND earlier.file_path = m.file_path
)
