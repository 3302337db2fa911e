SELECT target_table, count(file_path) AS file_count,
       coalesce(sum(rows_parsed), 0)::BIGINT AS rows_parsed,
       coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
       coalesce(sum(error_count), 0)::BIGINT AS rows_rejected
FROM {{load_rules}} LEFT JOIN {{bulk_load_history}} USING (target_table)
GROUP BY target_table
