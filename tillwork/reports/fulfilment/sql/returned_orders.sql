WITH came_back AS (SELECT order_ref, reshipment_no, doc_id, min(event_at) AS returned_at FROM flow WHERE code = 'D' GROUP BY ALL),
charges AS (
    SELECT order_ref, item.reshipment_no AS reshipment_no, first(item.carrier_charge ORDER BY item_no) AS charge
    FROM (SELECT order_ref, unnest(reshipments) AS item, generate_subscripts(reshipments, 1) AS item_no FROM order_control)
    GROUP BY ALL
),
first_sales AS (SELECT * FROM sales QUALIFY doc_id = min(doc_id) OVER (PARTITION BY order_number))
SELECT r.*, upper(left(coalesce(h.note, ''), 200)) AS note, o.seller_code, s.code_group AS sector,
       CASE WHEN r.reshipment_no IS NULL THEN c.carrier_charge ELSE g.charge END AS carrier_charge,
       CASE WHEN r.reshipment_no IS NULL THEN o.freight END AS freight
FROM came_back r
JOIN order_control c ON c.order_ref = r.order_ref
JOIN live h ON h.doc_id = r.doc_id
LEFT JOIN charges g ON g.order_ref = r.order_ref AND g.reshipment_no = r.reshipment_no
LEFT JOIN first_sales o ON o.order_number = c.order_number
LEFT JOIN latest s ON s.kind = 'SELLER' AND s.code = o.seller_code
