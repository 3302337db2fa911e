SELECT employee_id, employee_name, unnest(skills) AS skill FROM {{employee_documents}}
