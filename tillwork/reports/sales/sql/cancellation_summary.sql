SELECT op, month, orders, total, days, sellers,
       CASE WHEN days = 0 THEN 0 ELSE orders // days END AS orders_per_day,
       CASE WHEN days = 0 THEN 0 ELSE total::DOUBLE / days END AS total_per_day,
       CASE WHEN sellers = 0 THEN 0 ELSE total::DOUBLE / sellers END AS total_per_seller,
       unpaid_orders
FROM (SELECT op, doc_month AS month, count(*) AS orders, coalesce(sum(total), 0) AS total,
             count(DISTINCT doc_date) AS days, count(DISTINCT seller_code) AS sellers,
             count(*) FILTER (regexp_matches(cancel_reason, '(?is)pedido.*sem.*pagamento')) AS unpaid_orders
      FROM all_sales WHERE cancelled_at IS NOT NULL GROUP BY ALL)
