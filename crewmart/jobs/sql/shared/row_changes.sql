-- The changes that turn the caller's relation old_rows into new_rows. Both have a column id.
SELECT change_action, count(DISTINCT change_action) OVER (PARTITION BY id) = 2 AS is_update,
       * EXCLUDE (change_action, id)
FROM (
    SELECT 'DELETE' AS change_action, * FROM (FROM old_rows EXCEPT ALL FROM new_rows)
    UNION ALL SELECT 'INSERT', * FROM (FROM new_rows EXCEPT ALL FROM old_rows)
)
