WITH declared AS (
    SELECT code, version::DATE AS day, amount AS balance
    FROM code_lists WHERE kind = 'BALANCE'
    QUALIFY version = max(version) OVER (PARTITION BY code, version::DATE)
)
SELECT code AS account_code, day, rtrim(name, ' ') AS account, balance, day_total, grand_total
FROM (SELECT *, sum(balance) OVER (PARTITION BY day) AS day_total, sum(balance) OVER () AS grand_total FROM declared)
JOIN latest USING (code)
WHERE kind = 'ACCOUNT'
