WITH RECURSIVE chain AS (
    SELECT doc_id, doc_date, doc_id AS root_doc_id, 0 AS depth FROM doc_headers
    WHERE source_doc_id IS NULL OR source_doc_id = doc_id OR source_doc_id NOT IN (SELECT doc_id FROM doc_headers)
    UNION ALL
    SELECT h.doc_id, h.doc_date, c.root_doc_id, c.depth + 1
    FROM chain c JOIN doc_headers h ON h.source_doc_id = c.doc_id AND h.doc_id <> c.doc_id
),
numbered AS (
    SELECT doc_id, root_doc_id, depth,
           (row_number() OVER (PARTITION BY root_doc_id ORDER BY depth, doc_date NULLS LAST, doc_id))::INT AS step_no
    FROM chain
)
SELECT doc_id, op, root_doc_id, depth, step_no FROM doc_headers LEFT JOIN numbered USING (doc_id)
