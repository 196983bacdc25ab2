WITH bartered AS (SELECT * FROM live WHERE partner_id IS NOT NULL)
SELECT h.partner_id, doc_id, entry_id, 'credit' AS kind, due_date AS day, amount_due AS amount
FROM bartered h JOIN instalments USING (doc_id) WHERE h.op = 507
UNION ALL
SELECT h.partner_id, doc_id, entry_id, 'debit', due_date, -amount_due
FROM bartered h JOIN instalments USING (doc_id) WHERE h.op = 57
UNION ALL
SELECT partner_id, doc_id, NULL, 'invoiced_debit', doc_date, -total FROM bartered WHERE op IN (111, 113)
UNION ALL
SELECT partner_id, doc_id, NULL, 'open_debit', doc_date, -total FROM bartered WHERE op = 57 AND is_open
