SELECT employee_id, employee_name, department,
       date_trunc('month', attendance_date)::DATE AS attendance_month,
       count(*) FILTER (attendance_status = 'PRESENT') AS present_days,
       count(*) FILTER (attendance_status = 'ABSENT') AS absent_days,
       count(*) FILTER (attendance_status = 'HALF_DAY') AS half_days,
       (round(sum(working_hours * 100) / nullif(10 * count(working_hours), 0)) / 10)
           ::DECIMAL(4, 1) AS avg_working_hours,
       (round(1000 * present_days / count(*)) / 10)::DECIMAL(4, 1) AS attendance_rate_pct
FROM attendance JOIN employee USING (employee_id)
GROUP BY employee_id, employee_name, department, attendance_month
