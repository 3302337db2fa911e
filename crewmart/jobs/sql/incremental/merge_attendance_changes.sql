SELECT * FROM attendance ANTI JOIN attendance_changes USING (attendance_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, change_action, is_update)
FROM (SELECT DISTINCT ON (attendance_id) * FROM attendance_changes ORDER BY change_id DESC)
WHERE change_action = 'INSERT'
