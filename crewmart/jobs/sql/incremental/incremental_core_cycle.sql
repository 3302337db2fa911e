WITH early AS (FROM employee_changes WHERE changed_at < TIMESTAMP '2025-04-08'),
staff AS (
    SELECT 1 AS cycle, * FROM (WITH employee_changes AS (FROM early) FROM {{current_employee}})
    UNION ALL SELECT 2, * FROM {{current_employee}}
), placed AS (
    SELECT cycle, employee_id, min(department_name) AS department_name
    FROM staff JOIN department ON department_name = staff.department
    GROUP BY ALL
), inserts AS (
    SELECT 'fact_attendance' AS fact_table, attendance_id AS source_id, employee_id, change_id,
           changed_at
    FROM attendance_changes ANTI JOIN {{fact_attendance}} USING (attendance_id)
    WHERE change_action = 'INSERT'
    UNION ALL
    SELECT 'fact_performance', review_id, employee_id, change_id, changed_at
    FROM review_changes ANTI JOIN {{fact_performance}} USING (review_id)
    WHERE change_action = 'INSERT'
), candidates AS (
    SELECT DISTINCT ON (fact_table, source_id) fact_table, source_id, employee_id,
           if(changed_at < TIMESTAMP '2025-04-08', 1, 2)::BIGINT AS arrived_cycle
    FROM inserts
    ORDER BY arrived_cycle, change_id
)
SELECT c.*, min(cycle)::BIGINT AS loaded_cycle, arg_min(department_name, cycle) AS department_name
FROM candidates c LEFT JOIN placed p ON p.employee_id = c.employee_id AND cycle >= arrived_cycle
GROUP BY ALL
