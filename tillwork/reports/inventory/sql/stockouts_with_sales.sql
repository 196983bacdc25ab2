WITH paid AS (SELECT l.* FROM sales h JOIN lines l USING (doc_id) WHERE h.payment_status = 'E')
SELECT p.product_id, a.available,
       EXISTS (FROM offers o WHERE o.product_id = p.product_id AND o.listed IN ('S', 'SIM')) AS is_listed,
       coalesce(p.usage = 'R', false) AND p.may_go_negative IS NOT TRUE AND a.available <= 0 AS sold_out,
       (SELECT coalesce(sum(quantity), 0) FROM paid WHERE paid.product_id = p.product_id) AS quantity,
       (SELECT coalesce(sum(net), 0) FROM paid WHERE paid.product_id = p.product_id) AS net
FROM articles p JOIN availability a USING (product_id)
WHERE p.is_active AND a.available < 1
