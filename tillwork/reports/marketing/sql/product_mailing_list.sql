SELECT doc_id, l.line_no, l.product_id, partner_id, rtrim(p.name, ' ') AS name, rtrim(s.name, ' ') AS street,
       rtrim(p.house_number, ' ') AS house_number, rtrim(d.name, ' ') AS district, rtrim(c.name, ' ') AS city,
       c.tag AS state, rtrim(p.postcode, ' ') AS postcode
FROM live h
JOIN lines l USING (doc_id)
JOIN partners p USING (partner_id)
JOIN latest s ON s.kind = 'STREET' AND s.code = p.street_code
JOIN latest d ON d.kind = 'DISTRICT' AND d.code = p.district_code
JOIN latest c ON c.kind = 'CITY' AND c.code = p.city_code
WHERE h.op = 550 AND h.payment_status = 'E' AND l.product_id IS NOT NULL
