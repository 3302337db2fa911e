WITH quarters AS (
    SELECT department, quarter_start, count(*) AS review_count,
           sum(performance_score)::DOUBLE / count(performance_score) AS avg_score,
           count(*) FILTER (performance_score >= 8) AS high_reviews,
           count(*) FILTER (performance_score < 5) AS low_reviews
    FROM {{quarterly_reviews}}
    JOIN (SELECT DISTINCT employee_id, department FROM employee) USING (employee_id)
    WHERE performance_score IS NOT NULL
    GROUP BY ALL
)
SELECT q.*, earlier.avg_score AS previous_avg_score
FROM quarters q
LEFT JOIN quarters earlier ON earlier.department IS NOT DISTINCT FROM q.department
                          AND earlier.quarter_start = q.quarter_start - INTERVAL 3 MONTH
