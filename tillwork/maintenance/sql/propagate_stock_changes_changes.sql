-- What the job does to the tables, given its expected rows as the table "result".
UPDATE products SET sync = struct_update(sync, available := r.available, stock_dirty := true, modified_at := touched_at)
FROM result r WHERE r.product_id = products.product_id
