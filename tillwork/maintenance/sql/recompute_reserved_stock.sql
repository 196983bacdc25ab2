SELECT product_id, company, location_code, s.reserved AS old_reserved, coalesce(reservation, 0) AS reserved,
       s.reserved IS DISTINCT FROM coalesce(reservation, 0) AS changed
FROM stock_levels s LEFT JOIN reservations USING (product_id)
