WITH described AS (SELECT *, try_cast(employee_metadata AS JSON) AS doc FROM employee)
SELECT * FROM {{document_values}}
