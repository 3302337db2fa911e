SELECT strftime(midnight, '%Y%m%d')::BIGINT AS date_key, midnight::DATE AS full_date
FROM (
    SELECT unnest(generate_series(min(attendance_date), max(attendance_date), INTERVAL 1 DAY))
    FROM attendance
) AS calendar (midnight)
