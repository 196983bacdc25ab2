SELECT p.product_id,
       p.telesales IS TRUE
           OR EXISTS (FROM offers o WHERE o.product_id = p.product_id AND o.listed IN ('S', 'SIM')) AS on_sale,
       (SELECT count(*) FROM kit_components WHERE component_id = p.product_id) AS kits,
       coalesce(s.on_hand, 0) AS on_hand, coalesce(reservation, 0) AS reserved,
       coalesce(reservation, 0) = 0 AS unreserved
FROM products p LEFT JOIN stock s USING (product_id) LEFT JOIN reservations USING (product_id)
WHERE p.is_active AND p.name ILIKE 'D.%'
