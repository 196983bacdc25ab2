WITH sides AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
),
texts AS (
    SELECT row_number() OVER (ORDER BY is_item, id, text) AS row_no,
           is_item,
           id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM sides
),
words AS (
    SELECT * EXCLUDE (words), len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
onward AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM words
),
windows AS (SELECT id AS item_id, run FROM onward WHERE is_item AND len(run) = least(n_words, 13)),
hits AS (
    SELECT row_no, item_id::VARCHAR AS item_id, unnest(range(place, place + size)) AS place
    FROM onward, (SELECT DISTINCT len(run) AS size FROM windows), windows
    WHERE NOT is_item AND len(windows.run) = size AND onward.run[:size] = windows.run
),
found AS (
    SELECT row_no,
           count(DISTINCT place) AS n_hit,
           count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY row_no
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN found USING (row_no)
WHERE NOT is_item
