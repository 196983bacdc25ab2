SELECT i.entry_id, h.order_number, i.due_date, i.amount_due, c.store_code, rtrim(p.name, ' ') AS customer,
       rtrim(p.phone, ' ') AS phone, rtrim(p.email, ' ') AS email
FROM instalments i
JOIN live h USING (doc_id)
JOIN partners p ON p.partner_id = h.partner_id
JOIN first_control c ON c.order_number = h.order_number
WHERE i.settled_at IS NULL AND i.due_date <= DATE '2017-12-15' AND h.op = 502 AND h.terms = 33
