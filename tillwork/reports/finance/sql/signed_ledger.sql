SELECT entry_id, settled_at, amount_settled * direction AS amount, rtrim(p.name, ' ') AS partner, center_code,
       CASE WHEN c.parent_code < 0 THEN center_code ELSE c.parent_code END AS parent_center
FROM instalments i JOIN partners p USING (partner_id) JOIN latest c ON c.kind = 'CENTER' AND c.code = i.center_code
WHERE settled_at IS NOT NULL AND direction IN (1, -1) AND settling_company = 1 AND account_code IN (4, 5, 7, 8, 11, 16)
  AND op <> 600 AND instrument_code NOT IN (7, 8, 9, 12)
