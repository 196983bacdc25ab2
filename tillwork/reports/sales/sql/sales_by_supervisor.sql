SELECT *, CASE WHEN total >= 35000 THEN 4 WHEN total >= 25000 THEN 3 WHEN total >= 15000 THEN 2
               WHEN total >= 5000 THEN 1 ELSE 0 END AS band
FROM (SELECT h.op, s.parent_code AS supervisor_code, h.doc_date, count(*) AS orders, sum(coalesce(h.total, 0)) AS total
      FROM sales h LEFT JOIN latest s ON s.kind = 'SELLER' AND s.code = h.seller_code
      WHERE h.doc_date IS NOT NULL GROUP BY ALL)
