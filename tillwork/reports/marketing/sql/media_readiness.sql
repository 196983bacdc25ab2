SELECT s.product_id, s.slot_no, s.starts_at, s.channel, a.available,
       CASE WHEN a.available < 1 THEN 'no_stock'
            WHEN EXISTS (FROM offers o WHERE o.product_id = s.product_id AND o.store_code IN (0, 1)
                         AND o.listed IN ('N', 'NÃO')) THEN 'not_listed' END AS warning
FROM slots s JOIN availability a USING (product_id)
WHERE left(s.status, 1) IN ('P', 'G', 'E') AND s.campaign_type NOT IN ('PAR_ARTIST', 'MERCHAN')
