WITH listed AS (SELECT DISTINCT product_id, store_code FROM offers WHERE listed IN ('S', 'SIM'))
SELECT product_id, a.available,
       count(*) FILTER (store_code = 0) > 0 AS store_0, count(*) FILTER (store_code = 1) > 0 AS store_1,
       count(*) FILTER (store_code = 2) > 0 AS store_2, count(*) FILTER (store_code = 3) > 0 AS store_3,
       count(store_code)::INT AS stores,
       coalesce(s.on_hand > 0 AND s.balance > 0 AND s.balance < count(store_code), false) AS is_thin
FROM articles p
JOIN availability a USING (product_id)
LEFT JOIN stock s USING (product_id)
LEFT JOIN listed USING (product_id)
WHERE p.is_active AND (p.unit = 'KT' OR p.unit <> 'KT' AND p.usage = 'R' AND p.category_code NOT BETWEEN 200000 AND 499999)
GROUP BY product_id, a.available, s.on_hand, s.balance
