WITH outbound AS (
    SELECT l.product_id, DATE '2017-12-15' - h.doc_date AS age, l.quantity
    FROM live h JOIN lines l USING (doc_id) WHERE l.stock_sign = -1 AND NOT l.reserves
)
SELECT p.product_id, p.days, coalesce(sum(o.quantity), 0) AS quantity,
       coalesce(sum(o.quantity), 0)::DOUBLE / p.days AS daily_mean
FROM (SELECT product_id, unnest([7, 15, 30, 45, 60, 90, 120, 150, 180]) AS days FROM products) p
LEFT JOIN outbound o ON o.product_id = p.product_id AND o.age >= 0 AND o.age < p.days
GROUP BY p.product_id, p.days
