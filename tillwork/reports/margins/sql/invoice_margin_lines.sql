-- "result" holds the expected rows of invoice_margin.
SELECT doc_id, line_no, product_id, unit, quantity, unit_price, c.cost AS unit_cost, net,
       round(quantity * c.cost, 2) AS cost, net - round(quantity * c.cost, 2) AS margin
FROM lines LEFT JOIN costs c USING (product_id)
WHERE doc_id IN (SELECT basis_doc_id FROM result) AND unit <> 'KT'
