SELECT product_id, label, brand, location_code,
       (SELECT max(logged_at) FROM product_history c
        WHERE c.product_id = p.product_id AND c.kind = 'COUNT'
          AND c.logged_at::DATE BETWEEN DATE '2017-01-01' AND DATE '2017-12-15') AS last_count
FROM articles p
WHERE is_active AND unit <> 'KT' AND usage <> 'S' AND category_code BETWEEN 100000 AND 199999
