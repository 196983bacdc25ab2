SELECT p.brand, h.doc_month, count(*), count(DISTINCT h.partner_id)
FROM sales h JOIN lines USING (doc_id) JOIN articles p USING (product_id)
WHERE h.payment_status = 'E' AND h.partner_id IS NOT NULL AND h.doc_date IS NOT NULL
GROUP BY p.brand, ROLLUP (h.doc_month)
