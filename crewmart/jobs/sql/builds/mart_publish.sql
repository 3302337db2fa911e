SELECT 'dept_performance' AS object_name, 'TABLE' AS object_kind, count(*) AS row_count
FROM {{dept_performance}}
UNION ALL SELECT 'attrition_risk', 'TABLE', count(*) FROM {{attrition_risk}}
UNION ALL SELECT 'employee_profile', 'VIEW', count(*) FROM {{employee_profile}}
UNION ALL SELECT 'department_kpi', 'VIEW', count(*) FROM {{department_kpi}}
UNION ALL SELECT 'employee_skills', 'VIEW', count(*) FROM {{employee_skills}}
UNION ALL SELECT 'employee_performance', 'VIEW', count(*) FROM {{employee_performance}}
UNION ALL SELECT 'attendance_trends', 'VIEW', count(*) FROM {{attendance_trends}}
UNION ALL SELECT 'attrition_analysis', 'VIEW', count(*) FROM {{attrition_analysis}}
