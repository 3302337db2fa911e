SELECT try_cast(f[1] AS BIGINT) AS department_id, f[2] AS department_name,
       f[3] AS office_location, f[4] AS manager_name
FROM {{csv_records}}
WHERE target_table = 'DEPARTMENT' AND loads_in_bulk
