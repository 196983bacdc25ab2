SELECT product_id, o.listing_no, o.store_code, c.cost, r.price,
       coalesce(r.price, 0) - coalesce(c.cost, 0) AS margin,
       coalesce(r.price::DOUBLE / nullif(c.cost, 0)::DOUBLE, 0) AS markup,
       coalesce(o.price - c.cost, 0) AS store_margin,
       coalesce(o.price::DOUBLE / nullif(c.cost, 0)::DOUBLE, 0) AS store_markup,
       (coalesce(s.balance, 0) * o.stock_percent)::DOUBLE / 100 AS store_share,
       CASE WHEN c.cost IS NULL OR r.price IS NULL THEN 'no_price'
            WHEN coalesce(s.balance, 0) <= 0 THEN 'no_stock' END AS warning
FROM articles p
JOIN offers o USING (product_id)
LEFT JOIN costs c USING (product_id)
LEFT JOIN prices r USING (product_id)
LEFT JOIN stock s USING (product_id)
WHERE p.is_active AND p.unit <> 'KT'
