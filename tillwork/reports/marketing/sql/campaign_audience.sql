SELECT partner_id, rtrim(name, ' ') AS name, rtrim(phone, ' ') AS phone, rtrim(phone2, ' ') AS phone2,
       lower(rtrim(email, ' ')) AS email
FROM partners
WHERE opted_in AND lower(rtrim(email, ' ')) NOT IN ('', 'none@shop.example')
  AND partner_id IN (SELECT partner_id FROM live JOIN lines USING (doc_id) JOIN products USING (product_id)
                     WHERE op IN (500, 501, 502, 515) AND payment_status = 'E')
