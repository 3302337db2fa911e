WITH sizes_after (object_name, rows_after) AS (
    SELECT 'employee', count(*) FROM {{current_employee}}
    UNION ALL SELECT 'attendance', count(*) FROM {{merge_attendance_changes}}
    UNION ALL SELECT 'performance_review', count(*) FROM {{current_reviews}}
    UNION ALL SELECT 'attrition_alert', count(*) FROM {{current_alerts}}
    UNION ALL SELECT 'dim_employee', count(*) FROM {{stream_dim_employee}}
    UNION ALL SELECT 'dept_performance', count(*) FROM {{refresh_dept_performance}}
    UNION ALL SELECT 'attrition_risk', count(*) FROM {{refresh_attrition_risk}}
), new_facts AS (
    SELECT fact_table AS object_name, count(*) AS rows_added
    FROM (SELECT fact_table, employee_id FROM {{stream_core_cycle}})
    JOIN {{current_employee}} e USING (employee_id)
    JOIN {{stream_dim_employee}} USING (employee_id)
    JOIN department d ON d.department_name = e.department
    GROUP BY ALL
)
SELECT object_name, row_count AS rows_before,
       coalesce(rows_after, row_count + rows_added, row_count) AS rows_after
FROM {{object_sizes}}
LEFT JOIN sizes_after USING (object_name)
LEFT JOIN new_facts USING (object_name)
WHERE sizes_after.rows_after IS NOT NULL OR starts_with(object_name, 'fact_')
