SELECT h.doc_id, h.seller_code, h.doc_date, rtrim(p.name, ' ') AS customer, rtrim(t.name, ' ') AS terms_name,
       h.payment_status, h.total, h.discount + h.line_discounts AS discounts, h.cancelled_at IS NOT NULL AS is_cancelled
FROM all_sales h
LEFT JOIN partners p USING (partner_id)
LEFT JOIN codes t ON t.kind = 'TERMS' AND t.code = h.terms AND t.version = h.terms_version
WHERE h.seller_code IS NOT NULL
