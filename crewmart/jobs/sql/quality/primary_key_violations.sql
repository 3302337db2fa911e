SELECT source_table, id_value, count(*) AS row_count, count(DISTINCT row_text) AS distinct_rows
FROM {{raw_rows}}
GROUP BY ALL
HAVING count(*) > 1
