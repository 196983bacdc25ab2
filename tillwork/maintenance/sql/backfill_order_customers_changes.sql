-- What the job does to the tables, given its expected rows as the table "result".
UPDATE order_control SET partner_id = r.partner_id FROM result r WHERE r.order_ref = order_control.order_ref
