SELECT h.seller_code, h.op, s.code_group AS sector,
       count(*) FILTER (NOT cancelled) AS live_orders, coalesce(sum(total) FILTER (NOT cancelled), 0) AS live_total,
       count(*) FILTER (cancelled) AS cancelled_orders, coalesce(sum(total) FILTER (cancelled), 0) AS cancelled_total,
       count(*) FILTER (unpaid) AS unpaid_orders, coalesce(sum(total) FILTER (unpaid), 0) AS unpaid_total,
       100 * cancelled_orders / (live_orders + cancelled_orders) AS cancelled_pct
FROM (SELECT *, cancelled_at IS NOT NULL AS cancelled,
             cancelled AND regexp_matches(cancel_reason, '(?is)pedido.*sem.*pagamento') AS unpaid
      FROM all_sales) h
LEFT JOIN latest s ON s.kind = 'SELLER' AND s.code = h.seller_code
GROUP BY h.seller_code, h.op, s.code_group
