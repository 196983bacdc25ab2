SELECT doc_id, line_no, product_id, quantity, unit_price, net
FROM live JOIN lines USING (doc_id)
WHERE op IN (500, 501, 502, 503, 504, 510, 515) AND usage = 'R'
