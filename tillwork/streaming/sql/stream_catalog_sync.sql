WITH changes AS (
    SELECT product_id, changed_at, 'stock' AS what FROM touches JOIN products USING (product_id)
    WHERE may_go_negative IS NOT TRUE
    UNION ALL
    SELECT product_id, logged_at, 'catalog' FROM product_history WHERE kind IN ('IMAGE', 'CROSS_SELL')
)
SELECT product_id,
       CASE WHEN bool_or(what = 'stock') THEN true ELSE first(sync.stock_dirty) END AS stock_dirty,
       CASE WHEN bool_or(what = 'catalog') THEN true ELSE first(sync.product_dirty) END AS product_dirty,
       max(changed_at) AS modified_at
FROM products JOIN changes USING (product_id)
WHERE sync IS NOT NULL AND changed_at IS NOT NULL AND (sync.modified_at IS NULL OR changed_at > sync.modified_at)
GROUP BY product_id
