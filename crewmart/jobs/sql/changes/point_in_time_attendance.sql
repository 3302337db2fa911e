WITH credited AS (
    SELECT *, attendance_date >= day AND attendance_date < next_day AS is_then,
           NOT isfinite(next_day) AS is_now
    FROM {{merge_attendance_changes}}
    JOIN (SELECT DISTINCT * EXCLUDE (employee_status) FROM {{employee_states}}) USING (employee_id)
    WHERE attendance_date IS NOT NULL
)
SELECT department, date_trunc('month', attendance_date)::DATE AS attendance_month,
       count(*) FILTER (is_then) AS records_then,
       (sum(working_hours) FILTER (is_then))::DECIMAL(18, 2) AS hours_then,
       count(*) FILTER (is_now) AS records_now,
       (sum(working_hours) FILTER (is_now))::DECIMAL(18, 2) AS hours_now
FROM credited
WHERE is_then OR is_now
GROUP BY ALL
