-- Both kinds of record in one shape: the starting tables, then the feeds.
WITH images AS MATERIALIZED (
    SELECT 'fact_attendance' AS fact_table, attendance_id AS source_id, change_id, change_action,
           employee_id, working_hours::DECIMAL(18, 2) AS measure,
           attendance_date::VARCHAR AS period, attendance_status AS remark
    FROM (FROM attendance UNION ALL BY NAME FROM attendance_changes)
    UNION ALL
    SELECT 'fact_performance', review_id, change_id, change_action,
           employee_id, performance_score, review_period, feedback
    FROM (FROM performance_review UNION ALL BY NAME FROM review_changes)
), keys_now AS MATERIALIZED (
    SELECT employee_id
    FROM {{current_employee}} e
    JOIN {{stream_dim_employee}} USING (employee_id)
    JOIN department d ON d.department_name = e.department
), built AS MATERIALIZED (
    SELECT images.* FROM images JOIN {{dimension_keys}} USING (employee_id) WHERE change_id IS NULL
), arrived AS (
    SELECT DISTINCT ON (fact_table, source_id) *
    FROM images ANTI JOIN built USING (fact_table, source_id)
    WHERE change_action = 'INSERT'
    ORDER BY change_id
), facts AS (
    FROM built UNION ALL SELECT arrived.* FROM arrived JOIN keys_now USING (employee_id)
), deciding AS MATERIALIZED (
    SELECT DISTINCT ON (fact_table, source_id) *
    FROM images
    WHERE change_id IS NOT NULL
    ORDER BY change_id DESC
), outdated AS (
    SELECT fact_table, source_id,
           if(d.change_action = 'INSERT', 'REPLACED', 'REMOVED') AS restatement,
           count(*) AS facts_before, sum(f.measure) AS total_before
    FROM facts f JOIN deciding d USING (fact_table, source_id)
    GROUP BY ALL
    HAVING restatement = 'REMOVED' OR bool_or(
        (f.employee_id, f.measure, f.period, f.remark)
        IS DISTINCT FROM (d.employee_id, d.measure, d.period, d.remark)
    )
), renewed AS (
    SELECT fact_table, source_id, count(*) AS facts_after, sum(measure) AS total_after
    FROM deciding JOIN keys_now USING (employee_id)
    WHERE change_action = 'INSERT'
    GROUP BY ALL
)
SELECT fact_table, source_id, restatement, facts_before, coalesce(facts_after, 0) AS facts_after,
       total_before::DECIMAL(18, 2) AS total_before, total_after::DECIMAL(18, 2) AS total_after
FROM outdated LEFT JOIN renewed USING (fact_table, source_id)
