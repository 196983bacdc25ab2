SELECT h.op, l.product_id, count(DISTINCT doc_id) AS orders, sum(l.quantity) AS quantity, sum(l.net) AS net
FROM all_sales h JOIN lines l USING (doc_id) JOIN products USING (product_id)
WHERE h.cancelled_at IS NOT NULL AND regexp_matches(h.cancel_reason, '(?is)pedido.*sem.*pagamento') AND l.usage = 'R'
GROUP BY ALL
