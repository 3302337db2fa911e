-- The exact counts that the monthly headcount estimates.
SELECT ['DEPARTMENT_MONTH', 'DEPARTMENT', 'MONTH', 'TOTAL']
           [1 + grouping(department, attendance_month)] AS grain,
       department, attendance_month, count(DISTINCT employee_id) AS present_employees
FROM (SELECT *, date_trunc('month', attendance_date)::DATE AS attendance_month FROM attendance)
JOIN employee USING (employee_id)
WHERE attendance_status = 'PRESENT' AND attendance_date IS NOT NULL
GROUP BY CUBE (department, attendance_month)
HAVING count(*) > 0
