WITH staff AS {{current_employee}}, alerts AS {{current_alerts}}
SELECT * FROM (
    WITH employee AS (FROM staff), attrition_alert AS (FROM alerts) FROM {{attrition_risk}}
)
