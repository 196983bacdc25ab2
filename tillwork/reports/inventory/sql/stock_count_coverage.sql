SELECT brand, products, counted, ((20000 * counted + products) // (2 * products)) * 0.01 AS counted_pct, last_count
FROM (SELECT p.brand, count(DISTINCT p.product_id) AS products, count(DISTINCT c.product_id) AS counted,
             max(c.logged_at) AS last_count
      FROM articles p
      LEFT JOIN product_history c ON c.product_id = p.product_id AND c.kind = 'COUNT'
                                 AND c.logged_at::DATE BETWEEN DATE '2017-01-01' AND DATE '2017-12-15'
      WHERE p.is_active AND p.unit <> 'KT' AND p.usage <> 'S' AND p.category_code BETWEEN 100000 AND 199999
      GROUP BY p.brand)
