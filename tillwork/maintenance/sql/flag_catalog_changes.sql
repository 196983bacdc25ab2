SELECT product_id, max(logged_at) AS edited_at
FROM products JOIN product_history USING (product_id)
WHERE kind IN ('IMAGE', 'CROSS_SELL') AND sync IS NOT NULL AND sync.product_dirty IS NOT TRUE AND logged_at IS NOT NULL
  AND (sync.modified_at IS NULL OR logged_at > sync.modified_at)
GROUP BY product_id
