SELECT employee_id, employee_name, skills, certifications, years_experience AS experience
FROM {{employee_documents}}
WHERE employee_metadata IS NOT NULL
