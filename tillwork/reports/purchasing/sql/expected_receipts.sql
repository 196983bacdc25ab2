SELECT h.expected_date, h.partner_id, l.unit, rtrim(p.name, ' ') AS supplier,
       count(l.product_id) AS line_count, sum(l.quantity) AS quantity
FROM live h JOIN lines l USING (doc_id) JOIN partners p USING (partner_id)
WHERE h.op BETWEEN 50 AND 59 AND h.expected_date IS NOT NULL
GROUP BY ALL
