SELECT target_table, file_path, line_number, bad_column, reason, line_text
FROM {{csv_records}}
WHERE is_bulk AND reason IS NOT NULL
