SELECT department_key, date_trunc('month', full_date)::DATE AS attendance_month,
       department_name, office_location, count(*) AS fact_rows,
       count(DISTINCT employee_key) AS employee_keys,
       sum(working_hours)::DECIMAL(18, 2) AS total_hours,
       (round(1000 * count(*) FILTER (attendance_status = 'PRESENT') / count(*)) / 10)
           ::DECIMAL(4, 1) AS attendance_rate_pct
FROM {{fact_attendance}}
JOIN {{dim_department}} USING (department_key)
JOIN {{dim_date}} USING (date_key)
GROUP BY ALL
