-- For a feed that arrives as one batch. Which row gets which of the new keys is open.
WITH built AS MATERIALIZED {{fact_attendance}}, arrived AS (
    SELECT DISTINCT ON (attendance_id) *
    FROM attendance_changes ANTI JOIN built USING (attendance_id)
    WHERE change_action = 'INSERT'
    ORDER BY change_id
)
SELECT * REPLACE (attendance_key + (SELECT count(*) FROM built) AS attendance_key)
FROM (WITH attendance AS (FROM arrived) FROM {{fact_attendance}})
