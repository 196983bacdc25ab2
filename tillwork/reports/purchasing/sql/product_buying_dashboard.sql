WITH recent AS (
    SELECT l.product_id, h.op, h.doc_date, CASE WHEN l.stock_sign = -1 AND NOT l.reserves THEN l.quantity END AS outbound
    FROM live h JOIN lines l USING (doc_id) WHERE h.doc_date BETWEEN DATE '2017-06-19' AND DATE '2017-12-15'
)
SELECT p.product_id,
       (SELECT coalesce(sum(outbound), 0) FROM recent r
        WHERE r.product_id = p.product_id AND doc_date >= DATE '2017-11-16') AS out_30,
       (SELECT coalesce(sum(outbound), 0) FROM recent r WHERE r.product_id = p.product_id) AS out_180,
       coalesce(balance, 0) AS balance,
       (SELECT max(doc_date) FROM recent r WHERE r.product_id = p.product_id AND op BETWEEN 100 AND 120) AS last_receipt,
       price::DOUBLE / nullif(cost, 0)::DOUBLE AS markup,
       (SELECT count(*) FROM slots s WHERE s.product_id = p.product_id AND s.status LIKE 'R%'
          AND s.starts_at::DATE BETWEEN DATE '2017-11-16' AND DATE '2017-12-15') AS aired_30
FROM articles p LEFT JOIN stock USING (product_id) LEFT JOIN costs USING (product_id) LEFT JOIN prices USING (product_id)
WHERE p.unit <> 'KT'
