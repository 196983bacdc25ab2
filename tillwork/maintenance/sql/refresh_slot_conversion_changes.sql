-- What the job does to the tables, given its expected rows as the table "result".
UPDATE products SET tv_slots = [struct_update(slot, conversion := fresh[n]) FOR slot, n IN tv_slots]
FROM (SELECT product_id, list(conversion ORDER BY slot_no) AS fresh FROM result GROUP BY ALL) r
WHERE r.product_id = products.product_id
