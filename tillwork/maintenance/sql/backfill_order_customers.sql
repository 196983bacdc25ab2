WITH possible AS (
    SELECT *
    FROM (SELECT order_number, partner_id, 'live' AS found_in, 1 AS preference FROM live
          UNION ALL
          SELECT e.order_number, h.partner_id, 'cancelled', 2 FROM main_flow e JOIN headers h USING (doc_id)
          WHERE e.code = 'P' AND h.cancelled_at IS NOT NULL)
    WHERE partner_id IN (SELECT partner_id FROM partners)
)
SELECT c.order_ref, c.order_number, first(p.partner_id ORDER BY preference, p.partner_id) AS partner_id,
       first(p.found_in ORDER BY preference) AS found_in, count(DISTINCT p.partner_id) AS candidates
FROM order_control c LEFT JOIN possible p USING (order_number)
WHERE c.partner_id IS NULL
GROUP BY c.order_ref, c.order_number
