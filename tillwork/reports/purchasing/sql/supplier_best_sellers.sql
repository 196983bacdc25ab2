WITH supplied AS (
    SELECT DISTINCT h.partner_id, l.product_id FROM live h JOIN lines l USING (doc_id)
    WHERE h.op BETWEEN 100 AND 111 AND h.partner_id IS NOT NULL
),
sold AS (
    SELECT l.product_id, sum(coalesce(l.quantity, 0)) AS quantity FROM live h JOIN lines l USING (doc_id)
    WHERE h.op BETWEEN 500 AND 504 OR h.op = 515 GROUP BY ALL
)
SELECT partner_id, product_id, quantity,
       (row_number() OVER (PARTITION BY partner_id ORDER BY quantity DESC, product_id))::INT AS place
FROM supplied JOIN sold USING (product_id)
QUALIFY place <= 10
