WITH old_rows AS (SELECT attendance_id AS id, * FROM attendance),
     new_rows AS (SELECT attendance_id AS id, * FROM {{merge_attendance_changes}})
SELECT * FROM {{row_changes}}
