SELECT *, CASE WHEN invoiced < printed THEN 'behind' WHEN invoiced - printed <= 15 THEN 'level' ELSE 'ahead' END AS band
FROM (SELECT e.event_at::DATE AS day, count(DISTINCT doc_id) FILTER (e.code = 'I') AS printed,
             count(DISTINCT doc_id) FILTER (e.code = 'V') AS invoiced
      FROM flow e JOIN live h USING (doc_id)
      WHERE e.code IN ('I', 'V') AND e.event_at IS NOT NULL AND (e.reshipment_no IS NULL OR h.is_free)
      GROUP BY ALL)
