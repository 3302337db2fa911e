WITH merged AS {{merge_attendance_changes}}
SELECT * FROM (WITH attendance AS (FROM merged) FROM {{attendance_trends}})
