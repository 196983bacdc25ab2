WITH affiliated AS (
    SELECT h.*, s.tag AS marketplace
    FROM live h JOIN latest s ON s.kind = 'SELLER' AND s.code = h.seller_code
    WHERE h.op = 502 AND s.tag IS NOT NULL
)
SELECT 'day' AS grain, marketplace, doc_date, NULL::BIGINT AS product_id, count(*) AS orders,
       NULL::DECIMAL(28, 4) AS quantity, sum(total) AS amount
FROM affiliated GROUP BY marketplace, doc_date
UNION ALL
SELECT 'product', marketplace, NULL, l.product_id, count(DISTINCT doc_id), sum(l.quantity), sum(l.net)
FROM affiliated JOIN lines l USING (doc_id) GROUP BY marketplace, l.product_id
