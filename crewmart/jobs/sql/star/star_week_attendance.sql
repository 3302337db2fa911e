SELECT full_date, office_location, count(attendance_key) AS fact_rows,
       count(*) FILTER (attendance_status = 'PRESENT') AS present_rows,
       count(*) FILTER (attendance_status = 'ABSENT') AS absent_rows,
       count(*) FILTER (attendance_status = 'HALF_DAY') AS half_day_rows,
       sum(working_hours)::DECIMAL(18, 2) AS total_hours
FROM (FROM {{dim_date}}, {{dim_department}})
LEFT JOIN {{fact_attendance}} USING (date_key, department_key)
WHERE full_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-07'
GROUP BY ALL
