-- Every row of the raw tables, as its id and its JSON text.
SELECT 'DEPARTMENT' AS source_table, department_id AS id_value, to_json(t)::VARCHAR AS row_text
FROM department t
UNION ALL SELECT 'EMPLOYEE', employee_id, to_json(t) FROM employee t
UNION ALL SELECT 'ATTENDANCE', attendance_id, to_json(t) FROM attendance t
UNION ALL SELECT 'PERFORMANCE_REVIEW', review_id, to_json(t) FROM performance_review t
UNION ALL SELECT 'ATTRITION_ALERT', alert_id, to_json(t) FROM attrition_alert t
