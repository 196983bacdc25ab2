WITH placed AS (
    SELECT order_ref, reshipment_no, doc_id, min(event_at) AS placed_at FROM flow e
    WHERE code = 'P' AND order_ref IS NOT NULL AND reshipment_no IS NOT NULL
      AND NOT EXISTS (FROM flow c WHERE c.code = 'C' AND c.order_ref = e.order_ref AND c.reshipment_no = e.reshipment_no)
    GROUP BY ALL
),
charges AS (
    SELECT order_ref, item.reshipment_no AS reshipment_no, first(item.carrier_charge ORDER BY item_no) AS carrier_charge
    FROM (SELECT order_ref, unnest(reshipments) AS item, generate_subscripts(reshipments, 1) AS item_no FROM order_control)
    GROUP BY ALL
),
contents AS (
    SELECT doc_id, bool_or(p.category_code BETWEEN 500000 AND 599999) AS magazine, sum(l.quantity * c.cost) AS worth
    FROM lines l LEFT JOIN products p USING (product_id) LEFT JOIN costs c USING (product_id) GROUP BY doc_id
)
SELECT order_ref, reshipment_no, doc_id, placed_at, CASE WHEN magazine THEN 'subscription' ELSE 'goods' END AS kind,
       free_reason, carrier_charge, CASE WHEN magazine THEN NULL ELSE round(coalesce(worth, 0), 2) END AS cost
FROM placed JOIN live USING (doc_id) LEFT JOIN charges USING (order_ref, reshipment_no) LEFT JOIN contents USING (doc_id)
