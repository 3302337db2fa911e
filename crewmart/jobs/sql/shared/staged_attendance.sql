SELECT loads_in_bulk, loads_on_arrival, line_number, file_path,
       try_cast(f[1] AS BIGINT) AS attendance_id, try_cast(f[2] AS BIGINT) AS employee_id,
       try_cast(f[3] AS DATE) AS attendance_date, f[4] AS attendance_status,
       try_cast(f[5] AS DECIMAL(4, 2)) AS working_hours
FROM {{csv_records}}
WHERE target_table = 'ATTENDANCE'
