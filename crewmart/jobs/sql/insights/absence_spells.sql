WITH days AS (
    SELECT employee_id, attendance_date,
           bool_and(attendance_status IS NOT DISTINCT FROM 'ABSENT') AS is_absent
    FROM attendance
    WHERE employee_id IS NOT NULL AND attendance_date IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY attendance_date)
            - row_number() OVER (PARTITION BY employee_id, is_absent ORDER BY attendance_date)
              AS run
    FROM days
)
SELECT employee_id, min(attendance_date) AS first_date, max(attendance_date) AS last_date,
       count(*) AS absent_days
FROM runs
WHERE is_absent
GROUP BY employee_id, run
