SELECT l.product_id, h.doc_id, h.order_number, h.op, h.doc_date, h.payment_status, h.seller_code,
       rtrim(s.name, ' ') AS seller, sum(l.quantity) AS quantity
FROM live h
JOIN lines l USING (doc_id)
LEFT JOIN latest s ON s.kind = 'SELLER' AND s.code = h.seller_code
WHERE h.is_open AND (h.op BETWEEN 500 AND 505 OR h.op = 515) AND l.product_id IS NOT NULL
GROUP BY ALL
