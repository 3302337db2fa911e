WITH texts AS (
    SELECT file_path, element_index,
           [nullif(nullif(txt, 'NULL'), 'null') FOR txt IN json_extract_string(
               doc, ['reviewId', 'employeeId', 'reviewPeriod', 'performanceScore', 'feedback']
           )] AS f
    FROM {{json_objects}}
    WHERE contains(file_path, 'performance_review')
)
SELECT file_path, element_index,
       try_cast(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS review_id,
       try_cast(regexp_extract(f[2], '^[+-]?\d+$') AS BIGINT) AS employee_id,
       f[3] AS review_period,
       try_cast(regexp_extract(f[4], '^[+-]?\d+(\.\d+)?$') AS DECIMAL(3, 1)) AS performance_score,
       f[5] AS feedback
FROM texts
WHERE review_id IS NOT NULL
  AND (f[2] IS NULL OR employee_id IS NOT NULL)
  AND (f[3] IS NULL OR length(f[3]) <= 20)
  AND (f[4] IS NULL OR performance_score IS NOT NULL)
