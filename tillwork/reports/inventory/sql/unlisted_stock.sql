WITH switched_off AS (
    SELECT product_id, store_code FROM offers WHERE store_code IS NOT NULL
    EXCEPT
    SELECT product_id, store_code FROM offers WHERE listed IN ('S', 'SIM')
),
bought AS (
    SELECT product_id, max(doc_date) AS last_bought FROM live JOIN lines USING (doc_id)
    WHERE op BETWEEN 100 AND 111 GROUP BY product_id
)
SELECT product_id, store_code, coalesce(s.balance, 0) AS balance, last_bought, c.parent_code AS parent_category
FROM articles p
JOIN switched_off USING (product_id)
LEFT JOIN stock s USING (product_id)
LEFT JOIN bought USING (product_id)
LEFT JOIN latest c ON c.kind = 'CATEGORY' AND c.code = p.category_code
WHERE p.is_active AND p.unit <> 'KT' AND p.name NOT ILIKE 'D.%' AND (s.balance > 0 OR last_bought >= DATE '2017-11-16')
