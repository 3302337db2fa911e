WITH old_rows AS (SELECT alert_id AS id, * FROM attrition_alert),
     new_rows AS (SELECT alert_id AS id, * FROM {{current_alerts}})
SELECT * FROM {{row_changes}}
