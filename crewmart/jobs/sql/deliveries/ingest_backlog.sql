WITH pending AS (FROM {{file_claims}} WHERE is_standing AND last_loaded_at IS NULL)
SELECT r.target_table, waiting.*, done.*
FROM {{load_rules}} r,
     (SELECT count(*) AS pending_files,
             coalesce(sum(strlen(file_text)), 0)::BIGINT AS pending_bytes,
             min(staged_at) AS oldest_pending_at
      FROM pending p WHERE p.target_table = r.target_table) waiting,
     (SELECT count(DISTINCT file_path) AS loaded_files, max(loaded_at) AS last_loaded_at
      FROM load_history h WHERE h.target_table = r.target_table) done
WHERE r.keyword IS NOT NULL
