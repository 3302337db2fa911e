SELECT department_name, count(DISTINCT employee_id) AS total_employees,
       (round(sum(performance_score * 100) / nullif(count(performance_score), 0)) / 100)
           ::DECIMAL(4, 2) AS avg_score,
       count(*) FILTER (performance_score < 5) AS low_performers,
       count(*) FILTER (performance_score >= 8) AS top_performers
FROM {{department_reviews}}
GROUP BY ALL
