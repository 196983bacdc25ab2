SELECT op, doc_date, count(*) AS orders, coalesce(sum(total), 0) AS total
FROM all_sales
WHERE cancelled_at IS NOT NULL AND regexp_matches(cancel_reason, '(?is)pedido.*sem.*pagamento')
GROUP BY ALL
