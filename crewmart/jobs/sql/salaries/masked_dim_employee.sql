SELECT role_name, d.* REPLACE (if(sees_salary, salary, NULL) AS salary)
FROM (VALUES ('ACCOUNTADMIN', true), ('HR_ADMIN', true), ('HR_ANALYST', false), ('GUEST', false))
         AS roles (role_name, sees_salary),
     {{dim_employee}} d
