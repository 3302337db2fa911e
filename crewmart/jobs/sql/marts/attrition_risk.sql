SELECT * EXCLUDE (designation, alert_status)
         REPLACE (if(risk_level = 'Low Risk', 'Medium Risk', risk_level) AS risk_level)
FROM {{attrition_analysis}}
