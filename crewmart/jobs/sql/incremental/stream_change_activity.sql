WITH delivered AS (
    SELECT 'employee_changes' AS feed_name, * FROM employee_changes
    UNION ALL BY NAME SELECT 'attendance_changes' AS feed_name, * FROM attendance_changes
    UNION ALL BY NAME SELECT 'review_changes' AS feed_name, * FROM review_changes
    UNION ALL BY NAME SELECT 'alert_changes' AS feed_name, * FROM alert_changes
)
SELECT feed_name, date_trunc('hour', changed_at) AS hour_start, count(*) AS change_count,
       count(*) FILTER (change_action = 'INSERT' AND NOT is_update) AS insert_count,
       count(*) FILTER (change_action = 'INSERT' AND is_update) AS update_count,
       count(*) FILTER (change_action = 'DELETE' AND NOT is_update) AS delete_count
FROM (SELECT DISTINCT feed_name, change_id, changed_at, change_action, is_update FROM delivered)
GROUP BY ALL
