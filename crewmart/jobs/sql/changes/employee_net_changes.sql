WITH old_rows AS (SELECT employee_id AS id, * FROM employee),
     new_rows AS (SELECT employee_id AS id, * FROM {{current_employee}})
SELECT * FROM {{row_changes}}
