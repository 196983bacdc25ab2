SELECT o.doc_id, o.partner_id, d.doc_id AS last_doc_id,
       CASE WHEN d.op IN (500, 501, 502, 503, 504, 508, 510, 515) THEN 'pending' WHEN d.op IN (505, 509) THEN 'picking'
            WHEN d.op IN (550, 556) THEN 'ready' WHEN d.op = 600 THEN 'returned' ELSE 'unknown' END AS stage,
       CASE WHEN o.is_free THEN 'free' WHEN o.payment_status = 'E' THEN 'paid'
            WHEN o.payment_status = 'P' THEN 'pending' ELSE 'unknown' END AS payment
FROM live o LEFT JOIN live d ON d.order_number = o.order_number AND d.is_free IS NOT DISTINCT FROM o.is_free
WHERE o.op IN (500, 501, 502, 503, 504, 510, 515)
QUALIFY row_number() OVER (PARTITION BY o.doc_id ORDER BY d.billed_at DESC NULLS LAST, d.doc_id DESC) = 1
