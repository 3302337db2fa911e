-- The reviews whose period names a quarter, with its first day.
SELECT *, make_date(review_period[4:]::INT, 3 * review_period[2]::INT - 2, 1) AS quarter_start
FROM performance_review
WHERE regexp_full_match(review_period, 'Q[1-4]-[1-9]\d{3}')
