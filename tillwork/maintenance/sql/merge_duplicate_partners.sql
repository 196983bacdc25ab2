SELECT *, (SELECT count(*) FROM doc_headers h WHERE h.partner_id = p.partner_id) AS documents,
       (SELECT count(*) FROM instalments i WHERE i.partner_id = p.partner_id) AS entries
FROM (SELECT partner_id, min(partner_id) OVER (PARTITION BY regexp_replace(tax_id, '[^0-9]', '', 'g')) AS survivor_id
      FROM partners WHERE regexp_matches(tax_id, '[0-9]')) p
WHERE partner_id <> survivor_id
