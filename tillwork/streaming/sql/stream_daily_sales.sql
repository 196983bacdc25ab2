SELECT h.doc_date, h.op, h.seller_code, s.parent_code AS supervisor_code, count(*) AS documents, sum(h.total) AS total
FROM live h LEFT JOIN latest s ON s.kind = 'SELLER' AND s.code = h.seller_code
WHERE h.doc_date IS NOT NULL
GROUP BY ALL
