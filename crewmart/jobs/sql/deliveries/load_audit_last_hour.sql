SELECT file_path, loaded_at, loader_name, rows_parsed,
       if(loader_name IS NOT NULL AND error_count > 0, 0, rows_parsed - error_count) AS rows_loaded,
       error_count,
       CASE WHEN rows_parsed IS NULL THEN 'NOT_STAGED' WHEN error_count = 0 THEN 'LOADED'
            WHEN rows_loaded = 0 THEN 'LOAD_FAILED' ELSE 'PARTIALLY_LOADED' END AS load_status
FROM (SELECT DISTINCT * FROM load_history)
LEFT JOIN {{csv_file_counts}} USING (target_table, file_path)
WHERE target_table = 'EMPLOYEE'
  AND loaded_at >= (SELECT max(loaded_at) FROM load_history) - INTERVAL 1 HOUR
