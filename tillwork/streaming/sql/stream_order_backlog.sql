SELECT order_number, min(event_at) FILTER (code = 'I') AS first_printed_at, max(event_at) AS last_event_at
FROM main_flow
WHERE order_number IN (SELECT order_number FROM main_flow WHERE code = 'I'
                       EXCEPT
                       SELECT order_number FROM main_flow WHERE code IN ('N', 'C', 'R', 'T'))
GROUP BY order_number
