WITH texts AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS row_no,
           doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
passages AS (
    SELECT row_no, place, string_agg(word, ' ') OVER onward AS passage
    FROM words
    WINDOW onward AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY place + 34 <= n_words
),
repeated AS (SELECT row_no, place FROM passages QUALIFY count(*) OVER (PARTITION BY passage) > 1),
removed AS (SELECT row_no, unnest(range(place, place + 35)) AS place FROM repeated),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (row_no, place)
    GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
