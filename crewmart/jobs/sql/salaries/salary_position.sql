SELECT *, count(*) OVER title AS peer_count,
       (median(salary::DECIMAL(11, 3)) OVER title)::DOUBLE AS median_salary,
       (rank() OVER (title ORDER BY salary) - 1) / count(*) OVER title AS share_paid_less
FROM (
    SELECT DISTINCT employee_id, designation, salary
    FROM employee
    WHERE employee_status = 'ACTIVE' AND salary IS NOT NULL
)
WINDOW title AS (PARTITION BY designation)
