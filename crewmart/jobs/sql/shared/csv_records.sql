-- One row per claimed CSV record: its field texts, its first fault, and which load would take it.
SELECT *, is_bulk AND reason IS NULL AS loads_in_bulk,
       is_standing AND last_loaded_at IS NULL
           AND count(reason) OVER (PARTITION BY target_table, file_path) = 0 AS loads_on_arrival
FROM (
    SELECT target_table, file_path, is_bulk, is_standing, last_loaded_at, line_number, line_text,
           list(txt ORDER BY place) AS f,
           arg_min(field_name, place) FILTER (fault IS NOT NULL) AS bad_column,
           arg_min(fault, place) FILTER (fault IS NOT NULL) AS reason
    FROM {{csv_fields}}
    GROUP BY ALL
)
