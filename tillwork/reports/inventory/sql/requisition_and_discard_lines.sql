SELECT CASE WHEN h.op = 250 THEN 'requisition' ELSE 'discard' END AS kind, doc_id, l.line_no, h.doc_date,
       s.code_group AS sector, h.seller_code, rtrim(s.name, ' ') AS requester, l.product_id,
       CASE WHEN h.op = 250 THEN l.quantity - l.delivered ELSE l.quantity END AS quantity,
       CASE WHEN h.op = 250 THEN (l.quantity - l.delivered)::DECIMAL(20, 4) * l.unit_cost ELSE l.amount END AS worth
FROM live h JOIN lines l USING (doc_id) LEFT JOIN latest s ON s.kind = 'SELLER' AND s.code = h.seller_code
WHERE h.op = 351 OR h.op = 250 AND h.status = 'L' AND l.usage = 'R' AND l.delivered < l.quantity
