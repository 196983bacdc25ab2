SELECT *
FROM (SELECT doc_id, order_number, partner_id, total, cancelled_at IS NOT NULL AS is_cancelled,
             (SELECT count(*) FROM instalments i WHERE i.doc_id = h.doc_id AND contains(bank_reference, '77')) AS matches,
             (SELECT count(*) FROM lines l WHERE l.doc_id = h.doc_id AND l.usage = 'R') AS sold_lines,
             (SELECT sum(net) FROM lines l WHERE l.doc_id = h.doc_id AND l.usage = 'R') AS net
      FROM headers h)
WHERE matches > 0
