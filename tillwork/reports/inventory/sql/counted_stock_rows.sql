SELECT product_id, s.company, s.location_code, p.label, p.brand, s.on_hand, s.reserved, s.last_count
FROM stock_levels s JOIN articles p USING (product_id)
WHERE s.last_count IS NOT NULL
