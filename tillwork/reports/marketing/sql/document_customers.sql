SELECT partner_id, h.doc_id, h.order_number, h.auth_code, rtrim(p.name, ' ') AS name, rtrim(p.tax_id, ' ') AS tax_id,
       rtrim(p.email, ' ') AS email, rtrim(p.phone, ' ') AS phone, rtrim(s.name, ' ') AS street,
       rtrim(p.house_number, ' ') AS house_number, rtrim(d.name, ' ') AS district, rtrim(c.name, ' ') AS city,
       c.tag AS state, rtrim(p.postcode, ' ') AS postcode
FROM headers h
JOIN partners p USING (partner_id)
LEFT JOIN latest s ON s.kind = 'STREET' AND s.code = p.street_code
LEFT JOIN latest d ON d.kind = 'DISTRICT' AND d.code = p.district_code
LEFT JOIN latest c ON c.kind = 'CITY' AND c.code = p.city_code
WHERE h.op BETWEEN 500 AND 504 OR h.op = 515
