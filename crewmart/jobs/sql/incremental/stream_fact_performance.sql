-- For a feed that arrives as one batch. Which row gets which of the new keys is open.
WITH built AS MATERIALIZED {{fact_performance}}, arrived AS (
    SELECT DISTINCT ON (review_id) *
    FROM review_changes ANTI JOIN built USING (review_id)
    WHERE change_action = 'INSERT'
    ORDER BY change_id
)
SELECT * REPLACE (review_key + (SELECT count(*) FROM built) AS review_key)
FROM (WITH performance_review AS (FROM arrived) FROM {{fact_performance}})
