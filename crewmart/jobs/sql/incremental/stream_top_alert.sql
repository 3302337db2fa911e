WITH alerts AS {{current_alerts}}
SELECT DISTINCT ON (employee_id)
       employee_id, count(*) OVER (PARTITION BY employee_id) AS alert_count,
       alert_id, attrition_score, alert_status, risk_level
FROM (WITH attrition_alert AS (FROM alerts) FROM {{rated_alerts}})
ORDER BY attrition_score DESC, alert_id, alert_status
