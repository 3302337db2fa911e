SELECT role_name, department, count(*) AS employee_rows, count(salary) AS salary_rows,
       count(*) FILTER (salary >= 100000) AS high_paid_rows,
       sum(salary)::DECIMAL(20, 2) AS total_salary, max(salary) AS max_salary
FROM (
    SELECT 'HR_ADMIN' AS role_name, department, salary FROM employee
    UNION ALL SELECT 'HR_ANALYST', department, NULL FROM employee
)
GROUP BY ALL
