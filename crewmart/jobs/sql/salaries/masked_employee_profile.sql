SELECT role_name, p.* REPLACE (if(role_name = 'HR_ADMIN', salary, NULL) AS salary)
FROM unnest(['HR_ADMIN', 'HR_ANALYST']) AS roles (role_name), {{employee_profile}} p
