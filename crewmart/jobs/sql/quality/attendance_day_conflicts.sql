SELECT employee_id, attendance_date, count(*) AS record_count,
       count(DISTINCT attendance_status) AS status_count,
       sum(working_hours)::DECIMAL(18, 2) AS total_hours,
       min(attendance_id) AS first_attendance_id, max(attendance_id) AS last_attendance_id
FROM (SELECT DISTINCT * FROM attendance)
WHERE employee_id IS NOT NULL AND attendance_date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
