-- The typed values of each JSON document doc in the caller's relation described.
SELECT *,
       CASE WHEN regexp_full_match(doc ->> 'employeeId', '[+-]?\d+(\.\d+)?')
            THEN try_cast(try_cast(doc ->> 'employeeId' AS DECIMAL(38, 0)) AS BIGINT)
       END AS described_id,
       CASE WHEN regexp_full_match(doc ->> 'yearsExperience', '[+-]?\d+(\.\d+)?')
            THEN try_cast(try_cast(doc ->> 'yearsExperience' AS DECIMAL(38, 0)) AS BIGINT)
       END AS years_experience,
       CASE WHEN json_type(doc, '$.skills') = 'ARRAY' THEN doc ->> '$.skills[*]' END AS skills,
       CASE WHEN json_type(doc, '$.certifications') = 'ARRAY'
            THEN doc ->> '$.certifications[*]' END AS certifications,
       CASE WHEN json_type(doc, '$.languages') = 'ARRAY'
            THEN doc ->> '$.languages[*]' END AS languages
FROM described
