SELECT employee_id, employee_name, designation, department, review_period, performance_score,
       feedback,
       if(performance_score >= 8, 'High Performer',
          if(performance_score >= 5, 'Average Performer', 'Low Performer')) AS performance_category
FROM performance_review JOIN (FROM employee WHERE employee_status = 'ACTIVE') USING (employee_id)
