-- What queries.benchmark_overlap returns, stated directly for DuckDB.
WITH item_words AS (
    SELECT item_id::VARCHAR AS item_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9[:^ascii:]]+'
           ) AS words
    FROM benchmark
),
document_words AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9[:^ascii:]]+'
           ) AS words
    FROM documents
),
item_windows AS (
    SELECT item_id, words[place:place + 12] AS passage
    FROM item_words, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS places(place)
    WHERE len(words) > 0
),
positions AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM (SELECT *, ahead[:width] AS passage FROM positions, (SELECT DISTINCT len(passage) AS width FROM item_windows))
    JOIN item_windows USING (passage)
    WHERE len(passage) = width
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, coalesce(len(words), 0) AS n_words FROM document_words) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
