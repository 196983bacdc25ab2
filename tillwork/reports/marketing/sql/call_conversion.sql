WITH numbers AS (
    SELECT phone_number, min(channel) AS channel, coalesce(sum(calls), 0)::BIGINT AS calls
    FROM slots WHERE phone_number IS NOT NULL GROUP BY phone_number
),
dialled AS (
    SELECT DISTINCT c.source AS phone_number, doc_id, h.total
    FROM sales h JOIN main_flow e USING (doc_id) JOIN control c USING (order_ref) WHERE e.code = 'P'
)
SELECT phone_number, channel, calls, count(doc_id) AS orders, coalesce(sum(total), 0) AS total,
       100 * count(doc_id) / nullif(calls, 0) AS conversion
FROM numbers LEFT JOIN dialled USING (phone_number)
GROUP BY phone_number, channel, calls
