WITH short AS (
    SELECT product_id,
           CASE WHEN s.balance < 0 THEN 'negative'
                WHEN s.balance <= p.min_stock AND s.minimum IS NOT NULL THEN 'minimum' END AS reason, s.balance
    FROM articles p JOIN stock s USING (product_id) WHERE p.is_active AND p.unit <> 'KT'
),
on_order AS (
    SELECT l.product_id, sum(l.quantity - l.delivered) AS inbound, min(h.expected_date) AS next_receipt
    FROM live h JOIN lines l USING (doc_id)
    WHERE h.op BETWEEN 1 AND 99 AND h.is_open AND h.doc_date >= DATE '2016-01-01' AND l.delivered < l.quantity
    GROUP BY l.product_id
)
SELECT *, balance + inbound AS projected FROM short LEFT JOIN on_order USING (product_id) WHERE reason IS NOT NULL
