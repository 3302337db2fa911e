SELECT * EXCLUDE (loads_in_bulk, loads_on_arrival, line_number)
FROM {{staged_attendance}}
WHERE loads_on_arrival
