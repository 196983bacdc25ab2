WITH goods AS (
    SELECT 'requisition' AS kind, seller_code, product_id, doc_id, quantity - delivered AS quantity,
           (l.quantity - delivered)::DECIMAL(20, 4) * unit_cost AS worth
    FROM live JOIN lines l USING (doc_id) WHERE op = 250 AND status = 'L' AND usage = 'R' AND delivered < l.quantity
    UNION ALL
    SELECT 'discard', seller_code, product_id, doc_id, quantity, amount FROM live JOIN lines USING (doc_id) WHERE op = 351
)
SELECT g.kind, s.code_group AS sector, product_id, count(DISTINCT doc_id) AS documents, sum(quantity) AS quantity,
       round(sum(worth), 2) AS worth
FROM goods g LEFT JOIN latest s ON s.kind = 'SELLER' AND s.code = g.seller_code
GROUP BY ALL
