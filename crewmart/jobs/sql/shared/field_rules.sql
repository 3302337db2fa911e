-- The CSV fields of each target. The bound of a text is its length; a number stays below its bound.
SELECT * FROM (VALUES
    ('DEPARTMENT', 1, 'department_id', 'id', NULL, true),
    ('DEPARTMENT', 2, 'department_name', 'text', 100, false),
    ('DEPARTMENT', 3, 'office_location', 'text', 100, false),
    ('DEPARTMENT', 4, 'manager_name', 'text', 100, false),
    ('EMPLOYEE', 1, 'employee_id', 'id', NULL, true),
    ('EMPLOYEE', 2, 'employee_name', 'text', 100, false),
    ('EMPLOYEE', 3, 'email', 'text', 150, false),
    ('EMPLOYEE', 4, 'department', 'text', 100, false),
    ('EMPLOYEE', 5, 'designation', 'text', 100, false),
    ('EMPLOYEE', 6, 'employee_status', 'text', 20, false),
    ('EMPLOYEE', 7, 'salary', 'number', 99999999.995, false),
    ('EMPLOYEE', 8, 'hire_date', 'day first', NULL, false),
    ('ATTENDANCE', 1, 'attendance_id', 'id', NULL, true),
    ('ATTENDANCE', 2, 'employee_id', 'id', NULL, false),
    ('ATTENDANCE', 3, 'attendance_date', 'year first', NULL, false),
    ('ATTENDANCE', 4, 'attendance_status', 'text', 20, false),
    ('ATTENDANCE', 5, 'working_hours', 'number', 99.995, false),
    ('PERFORMANCE_REVIEW', 1, 'review_id', 'id', NULL, true),
    ('PERFORMANCE_REVIEW', 2, 'employee_id', 'id', NULL, false),
    ('PERFORMANCE_REVIEW', 3, 'review_period', 'text', 20, false),
    ('PERFORMANCE_REVIEW', 4, 'performance_score', 'number', 99.95, false),
    ('PERFORMANCE_REVIEW', 5, 'feedback', 'text', NULL, false),
    ('ATTRITION_ALERT', 1, 'alert_id', 'id', NULL, true),
    ('ATTRITION_ALERT', 2, 'employee_id', 'id', NULL, true),
    ('ATTRITION_ALERT', 3, 'attrition_score', 'number', 999.995, true),
    ('ATTRITION_ALERT', 4, 'alert_reason', 'text', 255, false),
    ('ATTRITION_ALERT', 5, 'alert_status', 'text', 20, false)
) AS rules (target_table, place, field_name, kind, bound, required)
