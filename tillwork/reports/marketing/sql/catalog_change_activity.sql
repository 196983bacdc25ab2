WITH changes AS (
    SELECT *, logged_at::DATE AS day FROM product_history
    WHERE product_id IS NOT NULL AND logged_at IS NOT NULL AND kind NOT IN ('COST', 'PRICE', 'COUNT')
)
SELECT 'day_kind' AS grain, day, kind, count(DISTINCT product_id) AS products, max(logged_at) AS last_change
FROM changes GROUP BY day, kind
UNION ALL
SELECT 'day', day, NULL, count(DISTINCT product_id), max(logged_at) FROM changes GROUP BY day
UNION ALL
SELECT 'kind', NULL, kind, count(DISTINCT product_id), max(logged_at) FROM changes GROUP BY kind
