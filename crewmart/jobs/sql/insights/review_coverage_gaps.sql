WITH hires AS (
    SELECT employee_id, min(hire_date) AS hire_date
    FROM employee
    WHERE employee_status = 'ACTIVE'
    GROUP BY ALL
), due AS MATERIALIZED (SELECT DISTINCT review_period, quarter_start FROM {{quarterly_reviews}})
SELECT employee_id, review_period, hire_date,
       if(count(review_id) = 0, 'MISSING', 'UNSCORED') AS gap_kind
FROM hires
JOIN due ON quarter_start >= hire_date
LEFT JOIN performance_review USING (employee_id, review_period)
GROUP BY ALL
HAVING count(performance_score) = 0
