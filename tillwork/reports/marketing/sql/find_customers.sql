SELECT p.partner_id,
       CASE WHEN contains(lower(p.name), 'ção') THEN 'name' WHEN contains(p.tax_id, '432') THEN 'tax_id'
            WHEN contains(p.phone, '123') OR contains(p.phone2, '123') THEN 'phone' END AS matched_on,
       rtrim(p.name, ' ') AS name, rtrim(c.name, ' ') AS city, c.tag AS state,
       (SELECT count(*) FROM sales h WHERE h.partner_id = p.partner_id) AS orders,
       (SELECT max(doc_date) FROM sales h WHERE h.partner_id = p.partner_id) AS last_order
FROM partners p LEFT JOIN latest c ON c.kind = 'CITY' AND c.code = p.city_code
WHERE matched_on IS NOT NULL
