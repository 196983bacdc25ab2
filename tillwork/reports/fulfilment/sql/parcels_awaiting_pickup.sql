WITH scans AS (
    SELECT order_ref, order_number, scan_no, scan.seen_at, scan.branch, upper(rtrim(scan.status, ' ')) AS status
    FROM (SELECT *, unnest(tracking) AS scan, generate_subscripts(tracking, 1) AS scan_no FROM order_control)
),
waiting AS (
    SELECT order_ref, order_number, min(seen_at) AS waiting_since,
           first(branch ORDER BY seen_at DESC, scan_no DESC) AS branch
    FROM scans
    WHERE status = 'W' AND seen_at IS NOT NULL
      AND order_ref NOT IN (SELECT order_ref FROM scans WHERE status IN ('B', 'K', 'L', 'R'))
    GROUP BY order_ref, order_number
)
SELECT order_ref, doc_id, waiting_since, branch, seller_code, rtrim(p.name, ' ') AS customer, rtrim(p.phone, ' ') AS phone
FROM waiting JOIN sales USING (order_number) LEFT JOIN partners p USING (partner_id)
