WITH old_rows AS (SELECT review_id AS id, * FROM performance_review),
     new_rows AS (SELECT review_id AS id, * FROM {{current_reviews}})
SELECT * FROM {{row_changes}}
