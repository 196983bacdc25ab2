WITH category AS (SELECT code, parent_code FROM latest WHERE kind = 'CATEGORY'),
valued AS (
    SELECT product_id, s.on_hand, round(s.on_hand * cost, 2) AS stock_value,
           coalesce(c3.code, c2.code, c1.code, c0.code) AS top_category
    FROM articles p
    JOIN stock s USING (product_id)
    LEFT JOIN costs USING (product_id)
    LEFT JOIN category c0 ON c0.code = p.category_code
    LEFT JOIN category c1 ON c1.code = c0.parent_code
    LEFT JOIN category c2 ON c2.code = c1.parent_code
    LEFT JOIN category c3 ON c3.code = c2.parent_code
    WHERE p.unit <> 'KT' AND s.on_hand > 0
)
SELECT *, coalesce(stock_value > 0, false)
          AND row_number() OVER (ORDER BY stock_value DESC NULLS LAST, product_id) <= 15 AS in_top_15
FROM valued
