SELECT i.settled_at::DATE AS day, i.account_code, i.center_code, rtrim(c.name, ' ') AS center, i.instrument_code, i.memo,
       count(*) AS entries, coalesce(sum(amount_cheque) FILTER (direction = 1), 0) AS income,
       coalesce(sum(amount_cheque) FILTER (direction = -1), 0) AS expense, coalesce(sum(amount_settled), 0) AS settled
FROM instalments i LEFT JOIN latest c ON c.kind = 'CENTER' AND c.code = i.center_code
WHERE i.settled_at IS NOT NULL AND i.direction IN (1, -1) AND i.account_code IN (4, 5, 6, 7, 8, 11, 14, 16)
GROUP BY ALL
