WITH kept AS (
    SELECT e.event_at::DATE AS day FROM flow e JOIN live h USING (doc_id)
    WHERE e.code = 'V' AND e.event_at IS NOT NULL AND (e.reshipment_no IS NULL OR h.is_free)
),
board AS (
    SELECT d.day, count(*) FILTER (op BETWEEN 100 AND 112) AS receipts, count(*) FILTER (op = 505) AS pick_lists,
           count(*) FILTER (op = 550) AS invoices, count(*) FILTER (op = 600) AS returned,
           count(*) FILTER ((op BETWEEN 500 AND 504 OR op = 515) AND payment_status = 'E' AND is_open) AS paid_backlog,
           (SELECT count(*) FROM kept WHERE kept.day = d.day) AS invoice_events
    FROM (SELECT doc_date AS day FROM live WHERE doc_date IS NOT NULL UNION SELECT day FROM kept) d
    LEFT JOIN live h ON h.doc_date = d.day
    GROUP BY d.day
)
SELECT * EXCLUDE (mean), floor(mean)::BIGINT AS trailing_mean, invoice_events / mean - 1 AS change_ratio
FROM (SELECT *, (SELECT sum(b.invoice_events) / count(*) FROM board b
                 WHERE b.day BETWEEN a.day - 7 AND a.day - 1 AND b.invoice_events > 0) AS mean
      FROM board a)
