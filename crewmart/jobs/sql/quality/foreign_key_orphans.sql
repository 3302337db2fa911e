WITH records AS (
    SELECT 'ATTENDANCE' AS source_table, employee_id FROM attendance
    UNION ALL SELECT 'PERFORMANCE_REVIEW', employee_id FROM performance_review
    UNION ALL SELECT 'ATTRITION_ALERT', employee_id FROM attrition_alert
)
SELECT source_table, missing_value, count(*) AS row_count
FROM (
    SELECT source_table, employee_id::VARCHAR AS missing_value
    FROM records ANTI JOIN employee USING (employee_id)
    UNION ALL
    SELECT 'EMPLOYEE', e.department
    FROM employee e ANTI JOIN department ON department_name = e.department
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
