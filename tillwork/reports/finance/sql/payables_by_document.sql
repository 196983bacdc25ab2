SELECT due_date - ((dayofweek(due_date) + 1) % 7)::INT + 2 AS week, due_date, doc_id, h.partner_id, count(*) AS entries,
       coalesce(sum(amount_due) FILTER (NOT is_forecast), 0) AS actual,
       coalesce(sum(amount_due) FILTER (is_forecast), 0) AS forecast, actual + forecast AS total
FROM instalments i JOIN live h USING (doc_id)
WHERE settled_at IS NULL AND account_code IN (4, 5) AND is_forecast IS NOT NULL AND due_date >= DATE '2017-12-15'
  AND h.status = 'L' AND (h.op BETWEEN 50 AND 55 OR h.op = 57 OR h.op BETWEEN 100 AND 104 OR h.op BETWEEN 107 AND 109)
GROUP BY due_date, doc_id, h.partner_id
