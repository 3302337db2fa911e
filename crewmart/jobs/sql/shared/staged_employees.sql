SELECT loads_in_bulk, loads_on_arrival, line_number, file_path,
       try_cast(f[1] AS BIGINT) AS employee_id, f[2] AS employee_name, f[3] AS email,
       f[4] AS department, f[5] AS designation, f[6] AS employee_status,
       try_cast(f[7] AS DECIMAL(10, 2)) AS salary,
       try_strptime(f[8], '%d-%m-%Y')::DATE AS hire_date
FROM {{csv_records}}
WHERE target_table = 'EMPLOYEE'
