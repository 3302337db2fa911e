-- Every department row with each review of each of its employee rows.
SELECT department_name, employee_id, performance_score
FROM (SELECT employee_id, department AS department_name FROM employee)
LEFT JOIN performance_review USING (employee_id)
RIGHT JOIN department USING (department_name)
