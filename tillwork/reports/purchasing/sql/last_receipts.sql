SELECT DISTINCT ON (l.product_id) l.product_id, h.doc_date, doc_id, l.line_no, h.partner_id, l.quantity, l.unit_price,
       l.discount, l.icms, l.ipi, l.substitution_tax
FROM live h JOIN lines l USING (doc_id)
WHERE h.op BETWEEN 100 AND 120 AND h.doc_date BETWEEN DATE '2017-06-19' AND DATE '2017-12-15' AND l.product_id IS NOT NULL
ORDER BY l.product_id, h.doc_date DESC, doc_id DESC, l.line_no DESC
