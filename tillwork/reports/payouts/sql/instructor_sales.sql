SELECT product_id, sum(l.quantity) AS quantity, prices.price
FROM live h JOIN lines l USING (doc_id) JOIN products p USING (product_id) LEFT JOIN prices USING (product_id)
WHERE (contains(lower(p.name), 'curso') OR contains(lower(p.complement), 'curso'))
  AND l.usage <> 'D' AND h.op IN (500, 501, 502, 515) AND h.payment_status = 'E'
GROUP BY ALL
