-- Which paths each target takes: by prefix in bulk, by keyword as a standing load.
SELECT * FROM (VALUES
    ('DEPARTMENT', 'departments.csv', NULL, '.csv'),
    ('EMPLOYEE', 'employees.csv', 'employee', '.csv'),
    ('ATTENDANCE', 'attendance.csv', 'attendance', '.csv'),
    ('PERFORMANCE_REVIEW', 'performance_review.csv', 'performance', '.csv'),
    ('ATTRITION_ALERT', 'attrition_alert.csv', 'attrition', '.csv'),
    ('EMPLOYEE_METADATA', 'employee_metadata.json', 'employee', '.json')
) AS rules (target_table, bulk_prefix, keyword, ending)
