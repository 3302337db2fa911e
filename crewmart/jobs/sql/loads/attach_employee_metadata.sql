WITH taken_files AS (FROM {{file_claims}} WHERE target_table = 'EMPLOYEE_METADATA' AND is_bulk)
SELECT * FROM {{attached_documents}}
