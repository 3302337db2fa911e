-- The objects in every staged JSON file that is a valid array.
SELECT * FROM (
    SELECT file_path, generate_subscripts(items, 1) - 1 AS element_index, unnest(items) AS doc
    FROM (
        SELECT file_path, json_extract(try_cast(file_text AS JSON), '$[*]') AS items
        FROM staged_file
        WHERE ends_with(file_path, '.json')
    )
)
WHERE json_type(doc) = 'OBJECT'
