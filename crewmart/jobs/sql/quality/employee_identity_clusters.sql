WITH RECURSIVE addresses AS (
    SELECT employee_id, nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                         'abcdefghijklmnopqrstuvwxyz'), '') AS address
    FROM employee
), reach (employee_id, reached_id) AS (
    SELECT employee_id, employee_id FROM employee
    UNION
    SELECT reach.employee_id, other.employee_id
    FROM reach
    JOIN addresses own ON own.employee_id = reach.reached_id
    JOIN addresses other USING (address)
)
SELECT employee_id, min(reached_id) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
