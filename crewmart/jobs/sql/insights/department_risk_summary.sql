SELECT department, count(*) AS active_employees,
       count(*) FILTER (risk >= 75) AS critical_risk,
       count(*) FILTER (risk >= 50 AND risk < 75) AS high_risk,
       count(*) FILTER (risk >= 25 AND risk < 50) AS medium_risk,
       count(*) FILTER (risk < 25) AS low_risk,
       count(*) - count(risk) AS no_open_alert,
       count(*) FILTER (risk >= 50) / count(*) AS at_risk_share
FROM (
    SELECT department, employee_id, max(attrition_score) FILTER (alert_status = 'OPEN') AS risk
    FROM employee LEFT JOIN attrition_alert USING (employee_id)
    WHERE employee_status = 'ACTIVE'
    GROUP BY ALL
)
GROUP BY ALL
