SELECT l.product_id, l.unit, p.brand,
       coalesce(p.location_code, (SELECT min(location_code) FROM stock_levels WHERE product_id = l.product_id)) AS location_code,
       coalesce(sum(l.quantity) FILTER (h.status = 'L' AND o.tag = 'E'), 0) AS inflow,
       coalesce(sum(l.quantity) FILTER (h.status = 'L' AND o.tag = 'B'), 0) AS outflow,
       inflow - outflow AS difference, coalesce(s.on_hand, 0) AS on_hand
FROM live h
JOIN lines l USING (doc_id)
JOIN latest o ON o.kind = 'OPERATION' AND o.code = h.op
LEFT JOIN articles p USING (product_id)
LEFT JOIN stock s USING (product_id)
WHERE l.product_id IS NOT NULL AND l.unit <> 'KT'
GROUP BY l.product_id, l.unit, p.brand, p.location_code, s.on_hand
