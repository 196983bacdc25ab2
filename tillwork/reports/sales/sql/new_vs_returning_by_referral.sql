SELECT h.op, upper(rtrim(r.name, ' ')) AS referral,
       CASE WHEN p.registered_at < h.doc_date::TIMESTAMP THEN 'returning' ELSE 'new' END AS customer_type,
       count(*) AS orders, sum(h.total) AS total
FROM sales h
JOIN partners p USING (partner_id)
LEFT JOIN latest r ON r.kind = 'REFERRAL' AND r.code = h.referral_code
GROUP BY ALL
