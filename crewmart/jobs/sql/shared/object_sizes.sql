-- The rows and the non-null salaries of all tables and reports.
SELECT 'RAW' AS layer, lower(source_table) AS object_name, row_count,
       if(source_table = 'EMPLOYEE', (SELECT count(salary) FROM employee), NULL) AS salaries
FROM {{raw_row_counts}}
UNION ALL
SELECT 'CORE', object_name, row_count,
       if(object_name = 'dim_employee', (SELECT count(salary) FROM {{dim_employee}}), NULL)
FROM {{core_star_build}}
UNION ALL
SELECT 'MART', object_name, row_count,
       if(object_name = 'employee_profile', (SELECT count(salary) FROM {{employee_profile}}), NULL)
FROM {{mart_publish}}
