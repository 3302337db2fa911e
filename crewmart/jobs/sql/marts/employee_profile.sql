WITH top_alert AS (
    SELECT DISTINCT ON (employee_id) *
    FROM attrition_alert
    ORDER BY attrition_score DESC, alert_id, alert_status
)
SELECT employee_id, employee_name, designation, salary, department_name, office_location,
       attrition_score, alert_status
FROM (SELECT *, department AS department_name FROM employee)
JOIN department USING (department_name)
LEFT JOIN top_alert USING (employee_id)
