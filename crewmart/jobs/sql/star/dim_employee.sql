SELECT row_number() OVER (ORDER BY employee_id, employee_name, email, designation, employee_status,
                                   salary, hire_date) AS employee_key,
       * EXCLUDE (department, employee_metadata)
FROM employee
