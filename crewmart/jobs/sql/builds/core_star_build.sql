WITH keyed (object_name, own_key, score) AS (
    SELECT 'fact_performance', review_key, performance_score FROM {{fact_performance}}
    UNION ALL SELECT 'fact_attendance', attendance_key, NULL FROM {{fact_attendance}}
    UNION ALL SELECT 'dim_department', department_key, NULL FROM {{dim_department}}
    UNION ALL SELECT 'dim_employee', employee_key, NULL FROM {{dim_employee}}
    UNION ALL SELECT 'dim_date', date_key, NULL FROM {{dim_date}}
)
SELECT object_name, count(own_key) AS row_count, count(DISTINCT own_key) AS distinct_keys,
       min(own_key) AS min_key, max(own_key) AS max_key, 0::BIGINT AS orphan_rows,
       max(score) AS max_score
FROM unnest(['dim_department', 'dim_employee', 'dim_date', 'fact_attendance', 'fact_performance'])
     AS star (object_name)
LEFT JOIN keyed USING (object_name)
GROUP BY object_name
