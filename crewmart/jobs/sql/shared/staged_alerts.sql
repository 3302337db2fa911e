SELECT loads_in_bulk, loads_on_arrival, line_number, file_path,
       try_cast(f[1] AS BIGINT) AS alert_id, try_cast(f[2] AS BIGINT) AS employee_id,
       try_cast(f[3] AS DECIMAL(5, 2)) AS attrition_score, f[4] AS alert_reason,
       f[5] AS alert_status
FROM {{csv_records}}
WHERE target_table = 'ATTRITION_ALERT'
