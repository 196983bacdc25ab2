SELECT partner_id, product_id, op, h.payment_status IS NOT DISTINCT FROM 'E' AS paid,
       max(doc_date) AS last_bought, count(*) FILTER (l.usage = 'R') > 0 AS loose,
       p.opted_in IS TRUE AS opted_in,
       (lower(rtrim(p.email, ' ')) NOT IN ('', 'none@shop.example')) IS TRUE AS has_email
FROM live h JOIN lines l USING (doc_id) JOIN partners p USING (partner_id) JOIN products USING (product_id)
WHERE op IN (500, 501, 502, 503, 504, 505, 515, 550, 600) AND coalesce(h.payment_status, 'P') IN ('E', 'P')
GROUP BY ALL
