-- What the job does to the tables, given its expected rows as the table "result".
UPDATE stock_levels SET reserved = (SELECT max(reserved) FROM result WHERE product_id = stock_levels.product_id);
UPDATE products SET sync = struct_update(sync, stock_dirty := true)
WHERE sync IS NOT NULL AND product_id IN (
    SELECT product_id FROM result UNION SELECT kit_id FROM kit_components JOIN result ON component_id = product_id)
