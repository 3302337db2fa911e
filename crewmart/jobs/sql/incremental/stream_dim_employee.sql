-- For a feed that arrives as one batch, in which new keys follow the order of the ids.
WITH dimension AS {{dim_employee}}, images AS (
    SELECT DISTINCT ON (employee_id)
           employee_id, employee_name, email, designation, employee_status, salary, hire_date
    FROM employee_changes
    WHERE change_action = 'INSERT'
    ORDER BY change_id DESC
)
SELECT * FROM dimension ANTI JOIN images USING (employee_id)
UNION ALL
SELECT employee_key, images.* FROM dimension JOIN images USING (employee_id)
UNION ALL
SELECT (SELECT count(*) FROM dimension) + row_number() OVER (ORDER BY employee_id), *
FROM images ANTI JOIN dimension USING (employee_id)
