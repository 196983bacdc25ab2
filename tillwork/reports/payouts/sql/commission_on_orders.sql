SELECT doc_month AS month, CASE WHEN op = 501 THEN 'inbound' ELSE 'outbound' END AS desk, seller_code,
       count(*) AS orders, sum(total - freight) AS goods, round(sum(total - freight) * 0.01, 2) AS commission
FROM live WHERE payment_status = 'E' AND seller_code <> 0 AND op IN (500, 501, 515)
GROUP BY ALL
