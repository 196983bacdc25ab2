SELECT k.doc_id, k.doc_date, k.is_open,
       EXISTS (FROM lines l WHERE l.doc_id = k.doc_id AND l.is_open) AS has_open_line,
       count(i.doc_id) > 0 AS has_invoice,
       count(*) FILTER (upper(rtrim(i.ship_label, ' ')) = upper(rtrim(k.ship_label, ' '))) AS label_invoices,
       min(i.doc_date) FILTER (upper(rtrim(i.ship_label, ' ')) = upper(rtrim(k.ship_label, ' '))) AS invoiced_on
FROM live k LEFT JOIN live i ON i.op = 550 AND i.order_number = k.order_number
WHERE k.op = 505
GROUP BY k.doc_id, k.doc_date, k.is_open
