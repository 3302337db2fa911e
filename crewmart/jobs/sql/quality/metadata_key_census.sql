WITH objects AS (SELECT doc FROM {{employee_documents}} WHERE json_type(doc) = 'OBJECT')
SELECT entry.key AS json_key,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS json_type,
       count(*) AS document_count, count(*) / (SELECT count(*) FROM objects) AS document_share
FROM objects, json_each(doc) entry
GROUP BY 1, 2
