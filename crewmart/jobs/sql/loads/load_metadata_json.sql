SELECT file_path, element_index, described_id AS employee_id,
       nullif(nullif(doc ->> 'employeeName', 'NULL'), 'null') AS employee_name,
       skills, certifications, languages, years_experience,
       CASE WHEN json_type(doc, '$.remoteEligible') = 'BOOLEAN'
            THEN (doc ->> 'remoteEligible') = 'true' END AS remote_eligible
FROM {{staged_documents}}
WHERE starts_with(file_path, 'employee_metadata.json')
