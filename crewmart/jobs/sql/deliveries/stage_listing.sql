SELECT file_path, staged_at, strlen(file_text) AS size_bytes, md5(file_text) AS content_md5,
       count(*) OVER (PARTITION BY file_text) AS copies, claimed_by
FROM staged_file
LEFT JOIN (
    SELECT file_path, string_agg(target_table, ',' ORDER BY target_table) AS claimed_by
    FROM {{file_claims}}
    WHERE is_standing
    GROUP BY file_path
) USING (file_path)
