WITH waiting AS (
    SELECT l.product_id, doc_id, h.op, h.source_doc_id, h.is_open IS TRUE AS is_open, l.quantity, l.held,
           (h.op = 505 AND l.is_open AND (l.usage = 'D' OR l.usage = 'R' AND l.unit <> 'KT')) IS TRUE AS pending
    FROM live h JOIN lines l USING (doc_id)
    WHERE (h.op BETWEEN 500 AND 505 OR h.op = 515) AND l.product_id IS NOT NULL
)
SELECT product_id, doc_id, op, source_doc_id, is_open, bool_or(pending) AS is_pending,
       count(*) FILTER (pending AND held > 0) > 0 AS is_held,
       coalesce(sum(quantity) FILTER (pending), 0) AS quantity, coalesce(sum(held) FILTER (pending), 0) AS held
FROM waiting WHERE pending OR is_open
GROUP BY ALL
