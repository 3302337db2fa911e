SELECT target_table, file_path, if(last_loaded_at IS NULL, 'NEW', 'REWRITTEN') AS file_state,
       staged_at, last_loaded_at
FROM {{file_claims}}
WHERE is_standing AND (last_loaded_at IS NULL OR staged_at > last_loaded_at)
