WITH latest AS (
    SELECT DISTINCT ON (employee_id) *
    FROM {{quarterly_reviews}}
    WHERE performance_score IS NOT NULL
    ORDER BY quarter_start DESC, review_id DESC, performance_score DESC
)
SELECT employee_id, review_period, performance_score, max(attrition_score) AS attrition_score,
       arg_max(risk_level, attrition_score) AS risk_level
FROM latest JOIN employee USING (employee_id) JOIN {{rated_alerts}} USING (employee_id)
WHERE employee_status = 'ACTIVE' AND performance_score >= 8
  AND alert_status = 'OPEN' AND attrition_score >= 50
GROUP BY ALL
