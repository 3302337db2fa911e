SELECT *
FROM (SELECT DISTINCT employee_id FROM employee) e,
     (SELECT count(*) AS review_count,
             sum(performance_score)::DOUBLE / count(performance_score) AS avg_score
      FROM performance_review r WHERE r.employee_id = e.employee_id),
     (SELECT count(*) AS attendance_rows,
             avg(if(attendance_status = 'PRESENT', 1, 0)) AS present_share,
             sum(working_hours)::DOUBLE / count(working_hours) AS avg_hours
      FROM attendance a WHERE a.employee_id = e.employee_id),
     (SELECT count(*) AS open_alerts, max(attrition_score) AS top_open_score
      FROM attrition_alert x WHERE x.employee_id = e.employee_id AND alert_status = 'OPEN')
