SELECT kit_id, component_id, kits_wanted, round(kits_wanted * quantity, 4) AS required, balance, covers, usable
FROM (SELECT *, (SELECT coalesce(sum(l.quantity - l.delivered), 0) FROM sales h JOIN lines l USING (doc_id)
                 WHERE h.is_open AND l.delivered < l.quantity AND l.product_id = k.kit_id) AS kits_wanted
      FROM kit_cover k)
