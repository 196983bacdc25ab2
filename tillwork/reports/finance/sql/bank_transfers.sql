SELECT entry_id, settled_at::DATE AS day, account_code, rtrim(a.name, ' ') AS account,
       CASE direction WHEN 1 THEN 'credit' WHEN -1 THEN 'debit' END AS side, amount_settled AS amount
FROM instalments i LEFT JOIN latest a ON a.kind = 'ACCOUNT' AND a.code = i.account_code
WHERE op = 803 AND settled_at IS NOT NULL AND account_code IN (4, 5, 6, 7, 11)
