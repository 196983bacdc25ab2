SELECT i.doc_date AS invoice_date, count(*) AS pairs,
       count(DISTINCT p.doc_id) AS pick_lists, count(DISTINCT i.doc_id) AS invoices
FROM live i
JOIN live p ON p.order_number = i.order_number AND upper(rtrim(p.ship_label, ' ')) = upper(rtrim(i.ship_label, ' '))
WHERE i.op = 550 AND p.op = 505
GROUP BY ALL
