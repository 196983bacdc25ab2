-- What the job does to the tables, given its expected rows as the table "result".
UPDATE doc_headers SET partner_id = survivor_id FROM result r WHERE r.partner_id = doc_headers.partner_id;
UPDATE instalments SET partner_id = survivor_id FROM result r WHERE r.partner_id = instalments.partner_id;
DELETE FROM partners WHERE partner_id IN (SELECT partner_id FROM result)
