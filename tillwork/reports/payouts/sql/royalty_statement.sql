WITH earning AS (
    SELECT CASE WHEN h.op IN (500, 501, 502, 503, 515) AND h.payment_status = 'E' THEN 'order'
                WHEN (h.op IN (550, 562) AND h.payment_status = 'E' OR h.op IN (556, 562) AND h.payment_status IS NULL)
                     AND h.is_free IS NOT TRUE AND h.partner_id <> p.author_id THEN 'invoice' END AS basis,
           p.product_id, p.author_id, p.royalty_type, p.royalty_rate, l.amount, l.quantity
    FROM live h JOIN lines l USING (doc_id) JOIN products p USING (product_id)
    WHERE p.pays_royalty AND p.author_id IN (SELECT partner_id FROM partners)
)
SELECT basis, product_id, author_id, sum(amount) AS amount, sum(quantity) AS quantity,
       CASE WHEN royalty_type LIKE '01%' THEN round(sum(amount) * royalty_rate * 0.01, 2)
            WHEN royalty_type LIKE '02%' THEN round(sum(quantity) * royalty_rate, 2) ELSE 0 END AS royalty
FROM earning WHERE basis IS NOT NULL
GROUP BY basis, product_id, author_id, royalty_type, royalty_rate
