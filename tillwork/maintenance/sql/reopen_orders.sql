WITH put_back AS (
    SELECT l.product_id, sum(coalesce(l.quantity, 0)) AS added
    FROM sales h JOIN lines l USING (doc_id)
    WHERE NOT h.is_open AND l.product_id IS NOT NULL
      AND EXISTS (FROM main_flow e WHERE e.order_number = h.order_number AND e.code = 'R')
      AND NOT EXISTS (FROM main_flow e WHERE e.order_number = h.order_number AND e.code = 'V')
    GROUP BY l.product_id
)
SELECT product_id, coalesce(s.company, 1) AS company, coalesce(s.location_code, 0) AS location_code, added,
       CASE WHEN s.company IS NULL THEN added ELSE s.on_hand + added END AS on_hand,
       CASE WHEN s.company IS NULL THEN added ELSE s.reserved + added END AS reserved,
       CASE WHEN s.company IS NULL THEN 'insert' ELSE 'update' END AS action, p.is_active IS FALSE AS reactivated
FROM put_back LEFT JOIN stock_levels s USING (product_id) LEFT JOIN products p USING (product_id)
