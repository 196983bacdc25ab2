SELECT l.product_id, h.payment_status, p.brand, count(*) AS line_count, sum(l.quantity) AS quantity, sum(l.net) AS net
FROM sales h JOIN lines l USING (doc_id) JOIN articles p USING (product_id)
WHERE l.usage <> 'D'
GROUP BY ALL
