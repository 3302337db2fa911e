SELECT target_table, field_name,
       count(line_number) - count(cell) AS absent_count,
       count(cell) - count(txt) AS null_token_count,
       count(txt) FILTER (fault IS NOT NULL) AS invalid_count,
       count(txt) FILTER (fault IS NULL) AS valid_count,
       max(length(txt)) AS max_length
FROM {{field_rules}} LEFT JOIN (FROM {{csv_fields}} WHERE is_bulk) USING (target_table, field_name)
GROUP BY ALL
