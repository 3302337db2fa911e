-- One row per claimed CSV record and declared field, with its text and its fault, if any.
WITH numbered AS (
    SELECT * EXCLUDE (file_text, parts),
           rtrim(unnest(parts), chr(13)) AS line_text,
           generate_subscripts(parts, 1) AS line_number
    FROM (SELECT *, string_split(file_text, chr(10)) AS parts FROM {{file_claims}})
), split AS MATERIALIZED (
    SELECT *, regexp_extract_all(',' || line_text, ', *("(?:[^"]|"")*"|[^,]*)', 1) AS cells
    FROM numbered
    WHERE line_number > 1 AND trim(line_text, ' ') <> ''
), unquoted AS (
    SELECT * EXCLUDE (cells),
           CASE WHEN starts_with(cells[place], '"') THEN replace(cells[place][2:-2], '""', '"')
                ELSE trim(cells[place], ' ') END AS cell
    FROM split JOIN {{field_rules}} USING (target_table)
), cleaned AS (
    SELECT *, CASE WHEN cell NOT IN ('NULL', 'null', 'N/A', '') THEN cell END AS txt FROM unquoted
)
SELECT *, CASE
    WHEN txt IS NULL THEN CASE WHEN required THEN 'MISSING' END
    WHEN kind = 'text' AND length(txt) > bound THEN 'TOO_LONG'
    WHEN kind = 'id' AND (NOT regexp_full_match(txt, '[+-]?\d+')
                          OR try_cast(txt AS BIGINT) IS NULL) THEN 'BAD_NUMBER'
    WHEN kind = 'number' AND (regexp_full_match(txt, '[+-]?\d+(\.\d+)?')
                              AND abs(try_cast(txt AS DECIMAL(38, 20))) < bound) IS NOT TRUE
        THEN 'BAD_NUMBER'
    WHEN kind = 'day first' AND (NOT regexp_full_match(txt, '\d\d?-\d\d?-\d{4}')
                                 OR try_strptime(txt, '%d-%m-%Y') IS NULL) THEN 'BAD_DATE'
    WHEN kind = 'year first' AND (NOT regexp_full_match(txt, '\d{4}-\d\d?-\d\d?')
                                  OR try_cast(txt AS DATE) IS NULL) THEN 'BAD_DATE'
END AS fault
FROM cleaned
