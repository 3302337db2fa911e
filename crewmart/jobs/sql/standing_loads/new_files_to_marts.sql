WITH new_employees AS MATERIALIZED {{stream_employee_files}},
new_alerts AS MATERIALIZED {{stream_alert_files}},
new_records AS MATERIALIZED (
    SELECT 'attendance' AS raw_table, 'fact_attendance' AS fact_table, attendance_id AS id,
           employee_id, file_path, line_number
    FROM {{staged_attendance}} WHERE loads_on_arrival
    UNION ALL
    SELECT 'performance_review', 'fact_performance', review_id, employee_id, file_path, line_number
    FROM {{staged_reviews}} WHERE loads_on_arrival
), old_facts AS (
    SELECT 'fact_attendance' AS fact_table, attendance_id AS id FROM {{fact_attendance}}
    UNION ALL SELECT 'fact_performance', review_id FROM {{fact_performance}}
), first_records AS (
    SELECT DISTINCT ON (fact_table, id) *
    FROM new_records ANTI JOIN old_facts USING (fact_table, id)
    ORDER BY file_path, line_number
), newcomers AS (
    SELECT employee_id FROM new_employees EXCEPT SELECT employee_id FROM employee
), staff AS (
    SELECT employee_id, department, false AS is_new FROM employee
    UNION ALL SELECT employee_id, department, true FROM new_employees
), gains (object_name) AS (
    SELECT 'employee' FROM new_employees
    UNION ALL SELECT 'attrition_alert' FROM new_alerts
    UNION ALL SELECT raw_table FROM new_records
    UNION ALL SELECT 'dim_employee' FROM newcomers
    UNION ALL
    SELECT fact_table
    FROM first_records
    JOIN staff s USING (employee_id)
    JOIN (SELECT employee_id FROM employee UNION ALL FROM newcomers) USING (employee_id)
    JOIN department d ON d.department_name = s.department
    UNION ALL SELECT 'attrition_risk' FROM staff JOIN new_alerts USING (employee_id)
    UNION ALL
    SELECT 'attrition_risk' FROM staff JOIN attrition_alert USING (employee_id) WHERE is_new
)
SELECT object_name, row_count AS rows_before,
       row_count + (SELECT count(*) FROM gains g WHERE g.object_name = o.object_name) AS rows_after
FROM {{object_sizes}} o
WHERE object_name IN ('employee', 'attendance', 'performance_review', 'attrition_alert',
                      'dim_employee', 'fact_attendance', 'fact_performance',
                      'dept_performance', 'attrition_risk')
