WITH received AS (
    SELECT l.product_id, h.doc_date, sum(l.quantity) AS quantity
    FROM live h JOIN lines l USING (doc_id)
    WHERE h.op BETWEEN 100 AND 120 AND h.doc_date BETWEEN DATE '2017-06-19' AND DATE '2017-12-15'
      AND l.product_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(a.doc_date - (SELECT max(b.doc_date) FROM received b
                                 WHERE b.product_id = a.product_id AND b.doc_date < a.doc_date), 0)::INT AS days_since
FROM received a
