SELECT employee_id, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM attendance
WHERE employee_id IS NOT NULL
GROUP BY employee_id
QUALIFY 100 * estimated_rows >= total_rows
