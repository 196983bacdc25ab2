SELECT doc_id, source, medium, campaign, total, freight
FROM live JOIN first_control USING (order_number)
WHERE op = 502 AND payment_status = 'E' AND source IS NOT NULL
