-- Every employee row after taking its last document from the caller's relation taken_files.
SELECT e.employee_id, e.employee_name, w.file_path AS source_path, w.element_index AS source_index,
       if(w.doc IS NULL, e.years_experience, w.years_experience) AS years_experience,
       if(w.doc IS NULL, len(e.skills), len(w.skills)) AS skill_count,
       coalesce(w.doc::VARCHAR, e.employee_metadata) AS employee_metadata
FROM {{employee_documents}} e
LEFT JOIN (
    SELECT DISTINCT ON (described_id) *
    FROM {{staged_documents}} SEMI JOIN taken_files USING (file_path)
    ORDER BY file_path DESC, element_index DESC
) w ON w.described_id = e.employee_id
