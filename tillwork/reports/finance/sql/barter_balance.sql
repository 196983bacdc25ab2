SELECT *, credit - debit AS order_balance, credit - invoiced_debit - open_debit AS invoice_balance
FROM (SELECT partner_id, coalesce(sum(due) FILTER (op = 507), 0) AS credit, coalesce(sum(due) FILTER (op = 57), 0) AS debit,
             coalesce(sum(total) FILTER (op IN (111, 113)), 0) AS invoiced_debit,
             coalesce(sum(total) FILTER (op = 57 AND is_open), 0) AS open_debit
      FROM (SELECT *, (SELECT sum(amount_due) FROM instalments i WHERE i.doc_id = h.doc_id) AS due FROM live h)
      WHERE op IN (57, 111, 113, 507) AND partner_id IS NOT NULL
      GROUP BY partner_id)
