WITH traced AS (
    SELECT i.doc_id,
           coalesce((SELECT min(o.doc_id) FROM sales o
                     WHERE o.order_number = i.order_number AND i.order_number > 200000 AND i.is_free IS NULL
                       AND (o.op <> 503 OR o.partner_id = i.partner_id)), i.doc_id) AS basis_doc_id
    FROM live i WHERE i.op = 550
),
costed AS (
    SELECT doc_id, round(sum(quantity * cost), 2) AS cost
    FROM lines LEFT JOIN costs USING (product_id) WHERE unit <> 'KT' OR unit = 'KT' AND usage = 'D' GROUP BY doc_id
)
SELECT t.doc_id, t.basis_doc_id, cost, total - cost AS margin, total - cost - freight AS goods_margin,
       total::DOUBLE / (CASE WHEN cost = 0 THEN 0.01 ELSE cost END)::DOUBLE AS markup,
       (total - freight)::DOUBLE / (CASE WHEN cost = 0 THEN 0.01 ELSE cost END)::DOUBLE AS goods_markup
FROM traced t JOIN live b ON b.doc_id = t.basis_doc_id LEFT JOIN costed c ON c.doc_id = t.basis_doc_id
