SELECT i.doc_id, o.doc_id AS order_doc_id, i.doc_date AS invoice_date, o.doc_date AS order_date, i.einvoice_key, o.freight
FROM live i JOIN live o USING (order_number)
WHERE i.op = 550 AND i.mode_code IN (10, 11) AND o.op BETWEEN 500 AND 503
