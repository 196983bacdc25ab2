SELECT n.parent_code AS parent_nature, nature_code, direction, sum(amount_settled * direction) AS amount
FROM instalments i LEFT JOIN latest n ON n.kind = 'NATURE' AND n.code = i.nature_code
WHERE settled_at IS NOT NULL AND NOT is_forecast AND account_code IN (4, 5, 7, 8, 11, 16, 17, 18, 19, 26, 27)
GROUP BY ALL
