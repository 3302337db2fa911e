-- Feeds that arrive as one batch act as if every change belonged to the first cycle.
WITH employee_changes AS (
    SELECT * REPLACE (TIMESTAMP '-infinity' AS changed_at) FROM employee_changes
), attendance_changes AS (
    SELECT * REPLACE (TIMESTAMP '-infinity' AS changed_at) FROM attendance_changes
), review_changes AS (
    SELECT * REPLACE (TIMESTAMP '-infinity' AS changed_at) FROM review_changes
)
SELECT * FROM {{incremental_core_cycle}}
