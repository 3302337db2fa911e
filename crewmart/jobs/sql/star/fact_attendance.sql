SELECT row_number() OVER (ORDER BY attendance_id, employee_key, department_key, attendance_date,
                                   attendance_status, working_hours) AS attendance_key,
       attendance_id, employee_key, department_key,
       strftime(attendance_date, '%Y%m%d')::BIGINT AS date_key, attendance_status, working_hours
FROM attendance JOIN {{dimension_keys}} USING (employee_id)
