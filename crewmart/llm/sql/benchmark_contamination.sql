-- Spell out the phrases of every size that a benchmark window has, and join both sides on them.
WITH split AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), words AS MATERIALIZED (
    SELECT doc_id, item_id, len(words) AS total, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), phrases AS MATERIALIZED (
    SELECT doc_id, item_id, total, place, size, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, item_id, size ORDER BY place
        ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING
    ) AS phrase
    FROM (SELECT DISTINCT * FROM words),
         (SELECT DISTINCT least(total, 10) AS size FROM words WHERE doc_id IS NULL)
), hits AS MATERIALIZED (
    SELECT d.doc_id, b.item_id::VARCHAR AS item_id, unnest(range(d.place, d.place + size)) AS place
    FROM phrases d JOIN phrases b USING (size, phrase)
    WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL
      AND size = least(b.total, 10) AND b.place + size - 1 <= b.total
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY doc_id
), spans AS (
    SELECT doc_id, count(DISTINCT place) AS n_spans
    FROM hits ANTI JOIN (SELECT doc_id, place + 1 AS place FROM hits) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(len(words), 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       totals.n_hit IS NOT NULL AS contaminated, coalesce(n_spans, 0)::INTEGER AS n_spans
FROM split LEFT JOIN totals USING (doc_id) LEFT JOIN spans USING (doc_id)
WHERE doc_id IS NOT NULL
