-- The audited hour holds the second run, which takes the files staged since the first.
WITH counted AS (
    SELECT target_table, file_path,
           coalesce(rows_parsed, 1) AS rows_parsed,
           coalesce(error_count, if(json_valid(file_text), 0, 1)) AS error_count
    FROM {{file_claims}} c LEFT JOIN {{csv_file_counts}} USING (target_table, file_path)
    WHERE c.is_standing AND last_loaded_at IS NULL AND staged_at >= TIMESTAMP '2025-04-08'
)
SELECT target_table, file_path, TIMESTAMP '2025-04-15' AS loaded_at,
       'feed_' || lower(target_table) AS loader_name, rows_parsed,
       if(error_count = 0, rows_parsed, 0) AS rows_loaded, error_count,
       if(error_count = 0, 'LOADED', 'LOAD_FAILED') AS load_status
FROM counted
