WITH described AS {{json_objects}}
SELECT * FROM {{document_values}}
