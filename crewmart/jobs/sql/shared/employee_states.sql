-- The employee table at the end of each day with changes, and before them all.
WITH days AS (
    SELECT DISTINCT changed_at::DATE AS day FROM employee_changes UNION SELECT DATE '-infinity'
), deciding AS (
    SELECT DISTINCT ON (day, employee_id) *
    FROM days JOIN employee_changes ON changed_at::DATE <= day
    ORDER BY change_id DESC
), periods AS (
    SELECT day, lead(day, 1, DATE 'infinity') OVER (ORDER BY day) AS next_day FROM days
)
SELECT * FROM periods JOIN (
    SELECT day, employee_id, department, employee_status
    FROM deciding
    WHERE change_action = 'INSERT'
    UNION
    SELECT day, employee_id, department, employee_status
    FROM (FROM days, employee) ANTI JOIN deciding USING (day, employee_id)
) USING (day)
