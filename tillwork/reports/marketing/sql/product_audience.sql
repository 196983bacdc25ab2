SELECT partner_id, rtrim(name, ' ') AS name, lower(rtrim(b.email, ' ')) AS email
FROM partners b
WHERE opted_in AND lower(rtrim(b.email, ' ')) NOT IN ('', 'none@shop.example')
  AND partner_id IN (
      SELECT h.partner_id FROM live h JOIN lines l USING (doc_id) JOIN products p USING (product_id)
      WHERE h.op IN (500, 501, 502, 515) AND h.payment_status = 'E'
        AND (contains(lower(p.name), 'crochê') OR contains(lower(p.complement), 'crochê') OR p.category_code = 510000))
