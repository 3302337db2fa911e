WITH versions AS (
    SELECT DISTINCT * FROM employee_changes WHERE change_action = 'INSERT'
    UNION ALL BY NAME SELECT * FROM employee
), ended AS (
    SELECT *, (SELECT arg_min(c.changed_at, c.change_id)
               FROM employee_changes c
               WHERE c.employee_id = v.employee_id
                 AND (v.change_id IS NULL OR c.change_id > v.change_id)) AS valid_to
    FROM versions v
)
SELECT employee_id, change_id, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       department, designation, employee_status, salary
FROM ended
