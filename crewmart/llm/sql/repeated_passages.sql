-- Spell out every window of 35 words, and remove the words of those that occur twice.
WITH words AS MATERIALIZED (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place
    FROM windows SEMI JOIN (SELECT phrase FROM windows GROUP BY ALL HAVING count(*) > 1) USING (phrase)
), marked AS (
    SELECT words.*, covered.place IS NOT NULL AS gone,
           gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens_span
    FROM words LEFT JOIN covered USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256,
       (count(word) FILTER (opens_span))::INTEGER AS n_spans
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
