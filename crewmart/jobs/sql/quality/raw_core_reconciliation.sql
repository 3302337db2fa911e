WITH records AS (
    SELECT *, CASE WHEN employee_id IS NULL THEN 'null'
                   WHEN employee_id NOT IN (SELECT employee_id FROM employee) THEN 'unknown'
                   WHEN employee_id IN (SELECT employee_id FROM {{dimension_keys}}) THEN 'matched'
                   ELSE 'unplaced' END AS fate
    FROM (
        SELECT 'fact_attendance' AS fact_table, employee_id FROM attendance
        UNION ALL SELECT 'fact_performance', employee_id FROM performance_review
    )
), facts AS (
    SELECT 'fact_attendance' AS fact_table, count(*) AS fact_rows FROM {{fact_attendance}}
    UNION ALL SELECT 'fact_performance', count(*) FROM {{fact_performance}}
)
SELECT fact_table, count(fate) AS raw_rows,
       count(*) FILTER (fate = 'null') AS null_employee_rows,
       count(*) FILTER (fate = 'unknown') AS unknown_employee_rows,
       count(*) FILTER (fate = 'unplaced') AS no_department_rows,
       count(*) FILTER (fate = 'matched') AS matched_rows,
       fact_rows, fact_rows - matched_rows AS extra_rows
FROM facts LEFT JOIN records USING (fact_table)
GROUP BY fact_table, fact_rows
