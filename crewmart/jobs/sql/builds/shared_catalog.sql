WITH staff AS MATERIALIZED {{current_employee}},
     days AS MATERIALIZED {{merge_attendance_changes}},
     reviews AS MATERIALIZED {{current_reviews}},
     alerts AS MATERIALIZED {{current_alerts}},
     live AS (
    WITH employee AS (FROM staff), attendance AS (FROM days),
         performance_review AS (FROM reviews), attrition_alert AS (FROM alerts)
    FROM {{publish_role_extracts}}
    WHERE layer <> 'CORE' AND object_name NOT IN ('dept_performance', 'attrition_risk')
)
SELECT role_name, layer, object_name, published.row_count AS rows_before,
       coalesce(live.row_count, published.row_count) AS rows_after,
       coalesce(live.visible_salaries, published.visible_salaries) AS visible_salaries
FROM {{publish_role_extracts}} published
LEFT JOIN live USING (role_name, layer, object_name)
