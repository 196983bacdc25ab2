SELECT doc_month AS month, op, count(*) FILTER (paid) AS paid_orders, count(*) FILTER (NOT paid) AS unpaid_orders,
       coalesce(sum(total) FILTER (paid), 0) AS paid_total, coalesce(sum(total) FILTER (NOT paid), 0) AS unpaid_total,
       (100 * paid_total)::DOUBLE / nullif(paid_total + unpaid_total, 0)::DOUBLE AS paid_pct
FROM (SELECT *, CASE WHEN cancelled_at IS NOT NULL OR payment_status IS NULL OR payment_status = 'P' THEN false
                     WHEN payment_status = 'E' THEN true END AS paid
      FROM all_sales WHERE terms IN (4, 5, 33, 34))
WHERE paid IS NOT NULL
GROUP BY doc_month, op
