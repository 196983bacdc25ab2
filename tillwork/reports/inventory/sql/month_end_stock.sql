WITH moved AS (
    SELECT l.product_id, h.doc_month, o.tag, l.quantity
    FROM live h JOIN lines l USING (doc_id) JOIN latest o ON o.kind = 'OPERATION' AND o.code = h.op
    WHERE h.status = 'L' AND l.unit <> 'KT'
),
grid AS (
    SELECT product_id, unnest(range(DATE '2015-12-01', DATE '2018-01-01', INTERVAL 1 MONTH))::DATE AS month
    FROM articles WHERE unit <> 'KT'
),
book AS (
    SELECT product_id, month,
           coalesce(sum(quantity) FILTER (tag = 'E' AND doc_month = month), 0) AS inflow,
           coalesce(sum(quantity) FILTER (tag = 'B' AND doc_month = month), 0) AS outflow,
           coalesce(any_value(on_hand), 0) - coalesce(sum(quantity) FILTER (tag = 'E' AND doc_month > month), 0)
               + coalesce(sum(quantity) FILTER (tag = 'B' AND doc_month > month), 0) AS closing
    FROM grid LEFT JOIN stock USING (product_id) LEFT JOIN moved USING (product_id)
    GROUP BY product_id, month
)
SELECT *, round(closing::DECIMAL(19, 4) * unit_cost, 2) AS stock_value
FROM (SELECT *, (SELECT amount FROM product_history c
                 WHERE c.product_id = book.product_id AND kind = 'COST' AND logged_at < month + INTERVAL 1 MONTH
                 ORDER BY logged_at DESC, amount DESC NULLS LAST LIMIT 1) AS unit_cost
      FROM book)
