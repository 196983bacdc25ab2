SELECT product_id, kind, max(logged_at) AS last_change,
       coalesce(any_value(listed_in), '') AS listed_in, coalesce(any_value(switched_off_in), '') AS switched_off_in
FROM product_history
LEFT JOIN (
    SELECT product_id,
           array_to_string(list_sort(list(DISTINCT store_code) FILTER (listed IN ('S', 'SIM'))), ',') AS listed_in,
           array_to_string(list_sort(list(DISTINCT store_code) FILTER (listed IN ('N', 'NÃO'))), ',') AS switched_off_in
    FROM offers WHERE store_code IS NOT NULL GROUP BY product_id
) USING (product_id)
WHERE product_id IS NOT NULL AND logged_at IS NOT NULL AND kind NOT IN ('COST', 'PRICE', 'COUNT')
GROUP BY product_id, kind
