-- Ratios are rounded in whole hundredths, because decimal division gives a double.
WITH traded AS (
    SELECT p.brand, l.unit,
           coalesce(sum(l.net) FILTER (h.op >= 500), 0) AS sold_net,
           coalesce(sum(l.quantity) FILTER (h.op >= 500), 0) AS sold_quantity,
           coalesce(sum(l.net) FILTER (h.op < 500), 0) AS bought_net,
           coalesce(sum(l.quantity) FILTER (h.op < 500), 0) AS bought_quantity,
           coalesce(round(sum(l.quantity * c.cost) FILTER (h.op >= 500), 2), 0) AS cost
    FROM live h JOIN lines l USING (doc_id) JOIN articles p USING (product_id) LEFT JOIN costs c USING (product_id)
    WHERE l.unit <> 'KT' AND (h.op IN (500, 501, 502, 503, 515) AND h.payment_status = 'E'
                              OR h.op BETWEEN 100 AND 111 AND h.status = 'L')
    GROUP BY p.brand, l.unit
),
cents AS (
    SELECT *, (sold_net * 100)::BIGINT AS s, nullif((bought_net * 100)::BIGINT, 0) AS b,
           nullif((cost * 100)::BIGINT, 0) AS c, ((sold_net - cost) * 100)::BIGINT AS m
    FROM traded
)
SELECT * EXCLUDE (s, b, c, m), sold_net - cost AS margin, sold_net - bought_net AS purchase_margin,
       coalesce(sign(s) * sign(c) * ((200 * abs(s) + abs(c)) // (2 * abs(c))), 0) * 0.01 AS markup,
       coalesce(sign(s) * sign(b) * ((200 * abs(s) + abs(b)) // (2 * abs(b))), 0) * 0.01 AS purchase_markup,
       coalesce(sign(m) * sign(s) * ((20000 * abs(m) + abs(s)) // nullif(2 * abs(s), 0)), 0) * 0.01 AS margin_pct
FROM cents
