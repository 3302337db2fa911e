WITH staff AS (SELECT DISTINCT employee_id, department AS team FROM employee)
SELECT *
FROM (SELECT DISTINCT department_name FROM department),
     (SELECT count(*) AS total_employees FROM staff WHERE team = department_name),
     (SELECT count(performance_score) AS scored_reviews,
             sum(performance_score)::DOUBLE / count(performance_score) AS avg_score
      FROM staff JOIN performance_review USING (employee_id) WHERE team = department_name),
     (SELECT count(working_hours) AS timed_records,
             sum(working_hours)::DOUBLE / count(working_hours) AS avg_daily_hours
      FROM staff JOIN attendance USING (employee_id) WHERE team = department_name)
