WITH sizes AS MATERIALIZED {{object_sizes}}
SELECT 'HR_ADMIN' AS role_name, layer, object_name, row_count, salaries AS visible_salaries
FROM sizes
UNION ALL
SELECT 'HR_ANALYST', layer, object_name, row_count, salaries * 0 FROM sizes WHERE layer <> 'RAW'
