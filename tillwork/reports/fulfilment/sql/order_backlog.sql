SELECT order_number, min(event_at) FILTER (code = 'I') AS first_printed_at, max(event_at) AS last_event_at
FROM main_flow WHERE order_number IS NOT NULL
GROUP BY order_number
HAVING count(*) FILTER (code = 'I') > 0 AND count(*) FILTER (code IN ('N', 'C', 'R', 'T')) = 0
