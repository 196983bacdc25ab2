SELECT doc_id, order_number, doc_date, partner_id
FROM live h
WHERE op = 505 AND doc_date >= DATE '2016-03-16'
  AND EXISTS (FROM main_flow e WHERE e.order_number = h.order_number AND e.code IN ('E', 'I'))
  AND NOT EXISTS (FROM main_flow e WHERE e.order_number = h.order_number AND e.code IN ('V', 'T', 'N'))
