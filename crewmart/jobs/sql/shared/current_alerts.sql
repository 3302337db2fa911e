SELECT * FROM attrition_alert ANTI JOIN alert_changes USING (alert_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, change_action, is_update)
FROM (SELECT DISTINCT ON (alert_id) * FROM alert_changes ORDER BY change_id DESC)
WHERE change_action = 'INSERT'
