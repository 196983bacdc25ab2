WITH listed AS (
    SELECT product_id, amount AS list_price FROM product_history WHERE kind = 'PRICE'
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY list_no DESC NULLS LAST, logged_at DESC NULLS LAST, amount DESC NULLS LAST) = 1
)
SELECT product_id, label, cost, price, list_price,
       CASE WHEN author_id IS NULL OR list_price IS NULL THEN NULL
            WHEN royalty_type LIKE '01%' THEN round(list_price::DECIMAL(20, 4) * royalty_rate * 0.01, 2)::DECIMAL(28, 4)
            WHEN royalty_type LIKE '02%' THEN royalty_rate ELSE 0 END AS unit_royalty
FROM articles LEFT JOIN costs USING (product_id) LEFT JOIN prices USING (product_id) LEFT JOIN listed USING (product_id)
