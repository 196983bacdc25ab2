SELECT op, hour(placed_at)::INT AS hour, count(*) AS orders, sum(total) AS total
FROM (SELECT *, (SELECT min(event_at) FROM main_flow e WHERE e.doc_id = h.doc_id AND e.code = 'P') AS placed_at
      FROM sales h)
WHERE placed_at IS NOT NULL
GROUP BY ALL
