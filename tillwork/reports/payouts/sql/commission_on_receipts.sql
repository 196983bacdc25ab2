-- Decimal division gives a double, so each earning is worked out in whole cents: cents = top / bottom.
SELECT month, desk, seller_code, count(*) AS entries, sum(amount_due) AS received,
       sum(sign(top) * sign(bottom) * ((2 * abs(top) + abs(bottom)) // (2 * abs(bottom))))::BIGINT * 0.01 AS commission
FROM (SELECT date_trunc('month', i.settled_at)::DATE AS month,
             CASE WHEN h.op = 501 THEN 'inbound' ELSE 'outbound' END AS desk, h.seller_code, i.amount_due,
             (i.amount_due * 100)::HUGEINT * ((h.total - h.freight) * 100)::HUGEINT AS top,
             nullif((h.total * 100)::HUGEINT * 100, 0) AS bottom
      FROM instalments i JOIN live h USING (doc_id)
      WHERE i.settled_at IS NOT NULL AND h.doc_date < DATE '2017-04-01' AND h.seller_code <> 0
        AND h.op IN (500, 501, 515))
GROUP BY ALL
