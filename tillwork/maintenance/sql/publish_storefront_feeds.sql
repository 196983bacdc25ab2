WITH flags AS (
    SELECT product_id, is_active,
           sync.stock_dirty IS TRUE OR may_go_negative IS NOT TRUE AND EXISTS (
               FROM touches t WHERE t.product_id = p.product_id AND changed_at > coalesce(sync.modified_at, '-infinity')
           ) AS stock_dirty,
           sync.product_dirty IS TRUE OR EXISTS (
               FROM product_history h WHERE h.product_id = p.product_id AND kind IN ('IMAGE', 'CROSS_SELL')
                                        AND logged_at > coalesce(sync.modified_at, '-infinity')
           ) AS product_dirty
    FROM products p WHERE sync IS NOT NULL
),
due AS (
    SELECT *, (is_active AND listed IN ('S', 'SIM')) IS TRUE AS offered
    FROM flags JOIN offers USING (product_id) JOIN availability USING (product_id)
    WHERE (stock_dirty OR product_dirty) AND store_code IS NOT NULL
    QUALIFY listing_no = max(listing_no) OVER (PARTITION BY product_id, store_code)
)
SELECT store_code, product_id,
       CASE WHEN NOT offered THEN 'withdraw' WHEN product_dirty THEN 'product' ELSE 'stock' END AS action,
       CASE WHEN offered AND available::DECIMAL(19, 4) * stock_percent > 0
            THEN floor(available::DECIMAL(19, 4) * stock_percent)::BIGINT // 100 ELSE 0 END AS quantity,
       CASE WHEN offered THEN price END AS price
FROM due
