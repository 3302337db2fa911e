WITH taken_files AS (
    FROM {{file_claims}}
    WHERE target_table = 'EMPLOYEE_METADATA' AND is_standing AND last_loaded_at IS NULL
)
SELECT * FROM {{attached_documents}}
