SELECT i.entry_id, l.line_no, doc_id, l.product_id, i.due_date, i.amount_due,
       l.amount::DOUBLE / count(*) OVER (PARTITION BY doc_id, l.line_no) AS line_share
FROM live h JOIN instalments i USING (doc_id) JOIN lines l USING (doc_id)
WHERE h.op = 506 AND h.status = 'L'
