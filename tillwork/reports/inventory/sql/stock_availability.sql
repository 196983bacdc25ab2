SELECT product_id, coalesce(s.on_hand, 0) AS on_hand, coalesce(s.reserved, 0) AS reserved,
       coalesce(s.balance, 0) AS balance, a.available, s.last_count, coalesce(s.on_hand < s.minimum, true) AS buy_now
FROM availability a LEFT JOIN stock s USING (product_id)
