WITH printed AS (
    SELECT order_number, min(event_at) AS printed_at, printed_at + INTERVAL 48 HOUR AS due_at
    FROM main_flow WHERE code = 'I' AND order_number IS NOT NULL GROUP BY order_number
),
closings AS (SELECT order_number, event_at FROM main_flow WHERE code IN ('N', 'C', 'R', 'T'))
SELECT *, (SELECT min(event_at) FROM closings c WHERE c.order_number = p.order_number) AS closed_at
FROM printed p
WHERE due_at < TIMESTAMP '2017-12-16'
  AND NOT EXISTS (FROM closings c WHERE c.order_number = p.order_number AND (event_at IS NULL OR event_at <= due_at))
