-- Every combination of keys under which a record of an employee id is filed.
SELECT employee_id, employee_key, department_key
FROM {{dim_department}}
JOIN (SELECT employee_id, department AS department_name FROM employee) USING (department_name)
JOIN {{dim_employee}} USING (employee_id)
