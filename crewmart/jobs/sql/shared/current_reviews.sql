SELECT * FROM performance_review ANTI JOIN review_changes USING (review_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, change_action, is_update)
FROM (SELECT DISTINCT ON (review_id) * FROM review_changes ORDER BY change_id DESC)
WHERE change_action = 'INSERT'
