SELECT target_table, file_path, rows_parsed, error_count, first_error_line,
       rows_parsed - error_count AS loaded_on_continue,
       if(error_count = 0, rows_parsed, 0) AS loaded_on_skip_file
FROM {{csv_file_counts}}
WHERE is_standing
