SELECT source_table, count(row_text) AS row_count
FROM unnest(['DEPARTMENT', 'EMPLOYEE', 'ATTENDANCE', 'PERFORMANCE_REVIEW', 'ATTRITION_ALERT'])
     AS raw (source_table)
LEFT JOIN {{raw_rows}} USING (source_table)
GROUP BY ALL
