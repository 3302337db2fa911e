SELECT loads_in_bulk, loads_on_arrival, line_number, file_path,
       try_cast(f[1] AS BIGINT) AS review_id, try_cast(f[2] AS BIGINT) AS employee_id,
       f[3] AS review_period, try_cast(f[4] AS DECIMAL(3, 1)) AS performance_score,
       f[5] AS feedback
FROM {{csv_records}}
WHERE target_table = 'PERFORMANCE_REVIEW'
