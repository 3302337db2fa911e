WITH department AS MATERIALIZED {{load_department_csv}},
attendance AS MATERIALIZED {{load_attendance_csv}},
performance_review AS MATERIALIZED {{load_review_csv}},
attrition_alert AS MATERIALIZED {{load_alert_csv}},
employee AS MATERIALIZED (
    SELECT e.*, w.doc::VARCHAR AS employee_metadata
    FROM {{load_employee_csv}} e
    LEFT JOIN (
        SELECT DISTINCT ON (described_id) *
        FROM {{staged_documents}}
        WHERE starts_with(file_path, 'employee_metadata.json')
        ORDER BY file_path DESC, element_index DESC
    ) w ON w.described_id = e.employee_id
)
SELECT layer, object_name, row_count FROM {{object_sizes}}
