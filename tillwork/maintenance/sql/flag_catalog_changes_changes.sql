-- What the job does to the tables, given its expected rows as the table "result".
UPDATE products SET sync = struct_update(sync, product_dirty := true)
WHERE product_id IN (SELECT product_id FROM result)
