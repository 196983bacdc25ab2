SELECT s.starts_at::DATE AS day, product_id, s.slot_no, p.label, s.starts_at, s.ends_at, s.channel, s.is_live,
       left(s.status, 1) AS status
FROM slots s JOIN articles p USING (product_id)
WHERE s.status NOT LIKE 'C%' AND s.starts_at IS NOT NULL
