SELECT employee_id, employee_name, designation, department, attrition_score, alert_reason,
       alert_status, risk_level
FROM {{rated_alerts}} JOIN employee USING (employee_id)
