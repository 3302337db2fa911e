WITH members AS MATERIALIZED (FROM {{employee_states}} WHERE employee_status = 'ACTIVE'),
places AS (
    SELECT snapshot_date, department, employee_id,
           bool_or(at_opening) AS was_here, bool_or(NOT at_opening) AS is_here,
           bool_or(was_here) OVER same_person AS was_anywhere,
           bool_or(is_here) OVER same_person AS is_anywhere
    FROM (
        SELECT next_day AS snapshot_date, department, employee_id, true AS at_opening FROM members
        UNION ALL
        SELECT day, department, employee_id, false FROM members
    )
    WHERE isfinite(snapshot_date)
    GROUP BY snapshot_date, department, employee_id
    WINDOW same_person AS (PARTITION BY snapshot_date, employee_id)
)
SELECT snapshot_date, department,
       count(*) FILTER (was_here) AS opening_headcount,
       count(*) FILTER (NOT was_anywhere) AS joiners,
       count(*) FILTER (NOT was_here AND was_anywhere) AS transfers_in,
       count(*) FILTER (NOT is_anywhere) AS leavers,
       count(*) FILTER (NOT is_here AND is_anywhere) AS transfers_out,
       count(*) FILTER (is_here) AS closing_headcount
FROM places
GROUP BY ALL
