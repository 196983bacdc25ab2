SELECT entry_id, settled_at, direction, center_code, rtrim(c.name, ' ') AS center, instrument_code, memo, amount_cheque
FROM instalments i LEFT JOIN latest c ON c.kind = 'CENTER' AND c.code = i.center_code
WHERE settled_at IS NOT NULL AND direction IN (1, -1) AND account_code = 8
