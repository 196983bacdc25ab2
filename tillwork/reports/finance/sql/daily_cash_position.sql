WITH facts AS (
    SELECT settled_at::DATE AS day, op, direction, amount_settled, NULL AS declared FROM instalments
    WHERE settled_at IS NOT NULL AND account_code IN (4, 5, 6, 7, 11)
    UNION ALL
    SELECT version::DATE, NULL, NULL, NULL, amount FROM code_lists WHERE kind = 'BALANCE' AND code IN (4, 5, 6, 7, 11)
    QUALIFY version = max(version) OVER (PARTITION BY code, version::DATE)
),
daily AS (
    SELECT day, coalesce(sum(amount_settled * direction) FILTER (direction IN (1, -1)), 0) AS net,
           coalesce(sum(amount_settled) FILTER (op = 803 AND direction = 1), 0) AS transfers_in,
           coalesce(sum(amount_settled) FILTER (op = 803 AND direction = -1), 0) AS transfers_out,
           sum(declared) AS declared_balance
    FROM facts GROUP BY day
)
SELECT day, net, sum(net) OVER (PARTITION BY year(day), month(day)) AS month_net, transfers_in, transfers_out,
       declared_balance
FROM daily
