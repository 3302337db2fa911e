SELECT department AS from_department, later.department AS to_department,
       count(*) AS transfer_count, count(DISTINCT employee_id) AS employee_count,
       max(later.changed_at) AS last_transfer_at
FROM (
    SELECT *, lead(c) OVER (PARTITION BY employee_id ORDER BY change_id) AS later
    FROM (SELECT DISTINCT * FROM employee_changes) c
)
WHERE change_action = 'DELETE' AND later.change_action = 'INSERT' AND is_update AND later.is_update
  AND department IS DISTINCT FROM later.department
GROUP BY ALL
