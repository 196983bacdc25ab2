SELECT doc_id, l.line_no, l.product_id, l.unit, l.quantity, l.unit_price, c.cost AS unit_cost, l.net,
       round(l.quantity * c.cost, 2) AS cost, l.net - round(l.quantity * c.cost, 2) AS margin
FROM sales JOIN lines l USING (doc_id) LEFT JOIN costs c USING (product_id)
WHERE l.unit <> 'KT'
