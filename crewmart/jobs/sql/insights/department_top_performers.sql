SELECT department,
       row_number() OVER (PARTITION BY department
                          ORDER BY mean_in_tenths DESC, review_count DESC, employee_id)
           AS score_rank,
       employee_id, review_count, avg_score
FROM (SELECT DISTINCT employee_id, department FROM employee WHERE employee_status = 'ACTIVE')
JOIN (
    SELECT employee_id, count(*) AS review_count,
           sum(performance_score)::DOUBLE / count(*) AS avg_score,
           sum(performance_score * 10) / count(*) AS mean_in_tenths
    FROM performance_review
    WHERE performance_score IS NOT NULL
    GROUP BY ALL
) USING (employee_id)
QUALIFY score_rank <= 3
