SELECT order_number, partner_id, max(found_in) AS found_in
FROM (SELECT order_number, partner_id, 'live' AS found_in FROM live
      UNION ALL
      SELECT e.order_number, h.partner_id, 'cancelled' FROM main_flow e JOIN headers h USING (doc_id)
      WHERE e.code = 'P' AND h.cancelled_at IS NOT NULL)
WHERE partner_id IN (SELECT partner_id FROM partners)
  AND order_number IN (SELECT order_number FROM order_control WHERE partner_id IS NULL)
GROUP BY ALL
