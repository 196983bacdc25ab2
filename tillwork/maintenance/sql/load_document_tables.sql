SELECT 'doc_headers' AS table_name, CASE WHEN cancelled_at IS NULL THEN 'live' ELSE 'archive' END AS destination,
       doc_month AS month, count(*) AS row_count, coalesce(sum(total), 0) AS amount
FROM headers GROUP BY ALL
UNION ALL
SELECT 'doc_lines', CASE WHEN h.doc_id IS NULL THEN 'quarantine' WHEN h.cancelled_at IS NULL THEN 'live' ELSE 'archive' END,
       h.doc_month, count(*), coalesce(sum(l.amount), 0)
FROM doc_lines l LEFT JOIN headers h ON h.doc_id = l.doc_id GROUP BY ALL
