SELECT department, len(hours) AS value_count,
       hours[(len(hours) * 10 + 99) // 100] AS hours_p10,
       hours[(len(hours) * 50 + 99) // 100] AS hours_p50,
       hours[(len(hours) * 90 + 99) // 100] AS hours_p90,
       hours[(len(hours) * 99 + 99) // 100] AS hours_p99
FROM (
    SELECT department, list(working_hours ORDER BY working_hours) AS hours
    FROM attendance JOIN (SELECT DISTINCT employee_id, department FROM employee) USING (employee_id)
    WHERE working_hours IS NOT NULL
    GROUP BY ALL
)
