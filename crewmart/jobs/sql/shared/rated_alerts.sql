-- Every alert with its risk level. The levels are 25 points apart.
SELECT *, ['Low Risk', 'Medium Risk', 'High Risk', 'Critical Risk']
          [1 + least(3, greatest(0, floor(attrition_score / 25)))::INT] AS risk_level
FROM attrition_alert
