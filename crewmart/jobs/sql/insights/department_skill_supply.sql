SELECT department, item ->> '$' AS skill, count(DISTINCT employee_id) AS holders,
       count(DISTINCT employee_id) FILTER (alert_status = 'OPEN' AND attrition_score >= 50)
           AS holders_at_risk
FROM (
    SELECT employee_id, department, unnest(json_extract(doc, '$.skills[*]')) AS item
    FROM {{employee_documents}}
    WHERE employee_status = 'ACTIVE'
)
LEFT JOIN attrition_alert USING (employee_id)
WHERE json_type(item) = 'VARCHAR'
GROUP BY ALL
