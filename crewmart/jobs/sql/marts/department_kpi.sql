-- Forms every pairing of reviews and attendance, which the job avoids. Sums are scaled to whole
-- numbers before they are divided, so that a mean on a rounding half is exact.
SELECT department_name, count(DISTINCT employee_id) AS total_employees,
       (round(sum(performance_score * 10) / nullif(count(performance_score), 0)) / 10)
           ::DECIMAL(3, 1) AS avg_department_score,
       (round(sum(working_hours * 100) / nullif(10 * count(working_hours), 0)) / 10)
           ::DECIMAL(4, 1) AS avg_daily_hours
FROM {{department_reviews}} LEFT JOIN attendance USING (employee_id)
GROUP BY ALL
