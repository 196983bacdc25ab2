WITH stalled AS (
    SELECT doc_id, order_number, doc_date FROM live h
    WHERE op = 505 AND doc_date >= DATE '2017-11-06'
      AND EXISTS (FROM main_flow e WHERE e.order_number = h.order_number AND e.code = 'I')
      AND NOT EXISTS (FROM main_flow e WHERE e.order_number = h.order_number AND e.code IN ('N', 'C', 'R', 'T'))
),
queue AS (
    SELECT DISTINCT order_number FROM live h
    WHERE op = 505 AND doc_date >= (SELECT min(doc_date) FROM stalled)
      AND NOT EXISTS (FROM main_flow e WHERE e.order_number = h.order_number AND e.code IN ('V', 'F'))
      AND EXISTS (FROM main_flow e WHERE e.order_number = h.order_number AND e.code = 'E'
                  AND NOT EXISTS (FROM main_flow w WHERE w.doc_id = e.doc_id AND w.code IN ('C', 'R')))
)
SELECT *, (row_number() OVER (ORDER BY doc_date, doc_id))::INT AS place, (SELECT count(*) FROM queue) AS waiting_orders
FROM stalled
QUALIFY place <= 10
