SELECT row_number() OVER (ORDER BY review_id, employee_key, department_key, review_period,
                                   performance_score, feedback) AS review_key,
       review_id, employee_key, department_key, review_period, performance_score, feedback
FROM performance_review JOIN {{dimension_keys}} USING (employee_id)
