SELECT * EXCLUDE (loads_in_bulk, loads_on_arrival, line_number, file_path)
FROM {{staged_alerts}}
WHERE loads_in_bulk
