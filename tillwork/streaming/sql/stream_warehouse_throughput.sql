WITH kept AS (
    SELECT DISTINCT event_at::DATE AS day, doc_id, code FROM flow e
    WHERE code IN ('I', 'V') AND event_at IS NOT NULL
      AND EXISTS (FROM live h WHERE h.doc_id = e.doc_id AND (e.reshipment_no IS NULL OR h.is_free))
)
SELECT day, count(*) FILTER (code = 'I') AS printed, count(*) FILTER (code = 'V') AS invoiced,
       CASE WHEN invoiced - printed > 15 THEN 'ahead' WHEN invoiced >= printed THEN 'level' ELSE 'behind' END AS band
FROM kept GROUP BY day
