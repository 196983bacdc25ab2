SELECT doc_id, cancelled_at IS NULL AND payment_status IS NOT DISTINCT FROM 'E', doc_date >= DATE '2017-09-01'
FROM all_sales WHERE terms IN (4, 5, 33, 34) AND doc_date IS NOT NULL ORDER BY doc_id
