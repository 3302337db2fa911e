WITH staff AS {{current_employee}}, reviews AS {{current_reviews}}
SELECT * FROM (
    WITH employee AS (FROM staff), performance_review AS (FROM reviews) FROM {{dept_performance}}
)
