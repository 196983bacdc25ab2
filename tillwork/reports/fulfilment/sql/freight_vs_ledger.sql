SELECT month, count(freight) AS orders, count(*) FILTER (freight > 0) AS charged_orders,
       coalesce(sum(freight), 0) AS billed, sum(freight)::DOUBLE / count(freight) AS mean_billed,
       coalesce(sum(settled), 0) AS paid_out
FROM (SELECT doc_month AS month, freight, NULL AS settled FROM sales
      WHERE payment_status = 'E' AND doc_date IS NOT NULL AND freight IS NOT NULL
      UNION ALL
      SELECT date_trunc('month', settled_at)::DATE, NULL, amount_settled FROM instalments
      WHERE settled_at IS NOT NULL AND NOT is_forecast AND nature_code = 220301)
GROUP BY month
