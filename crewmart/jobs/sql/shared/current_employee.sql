SELECT * FROM employee ANTI JOIN employee_changes USING (employee_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, change_action, is_update)
FROM (SELECT DISTINCT ON (employee_id) * FROM employee_changes ORDER BY change_id DESC)
WHERE change_action = 'INSERT'
