-- Every staged file with each target that claims it or has loaded it.
SELECT * FROM (
    SELECT f.*, r.target_table,
           ends_with(file_path, ending) AND starts_with(file_path, bulk_prefix) AS is_bulk,
           ends_with(file_path, ending) AND contains(file_path, keyword) AS is_standing,
           (SELECT max(loaded_at) FROM load_history h
            WHERE h.file_path = f.file_path AND h.target_table = r.target_table) AS last_loaded_at
    FROM staged_file f, {{load_rules}} r
)
WHERE is_bulk OR is_standing OR last_loaded_at IS NOT NULL
