SELECT row_number() OVER (ORDER BY department_id, department_name, office_location, manager_name)
           AS department_key,
       *
FROM department
