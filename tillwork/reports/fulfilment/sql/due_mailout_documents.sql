SELECT product_id, p.issue_date, doc_id, h.partner_id, count(*) AS line_count, sum(l.quantity - l.delivered) AS outstanding
FROM live h JOIN lines l USING (doc_id) JOIN products p USING (product_id)
WHERE h.op = 508 AND l.delivered < l.quantity AND p.category_code BETWEEN 500000 AND 599999
  AND p.issue_date <= DATE '2017-12-31'
GROUP BY ALL
