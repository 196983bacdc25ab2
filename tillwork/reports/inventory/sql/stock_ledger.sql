SELECT *, CASE WHEN confirmed AND effect = 'E' THEN quantity WHEN confirmed AND effect = 'B' THEN -quantity
               ELSE 0 END AS net_flow
FROM (SELECT l.product_id, l.unit, o.tag AS effect, o.code_group AS op_group, coalesce(h.status = 'L', false) AS confirmed,
             count(DISTINCT doc_id) AS documents, coalesce(sum(l.quantity), 0) AS quantity
      FROM live h JOIN lines l USING (doc_id) JOIN latest o ON o.kind = 'OPERATION' AND o.code = h.op
      WHERE l.product_id IS NOT NULL AND l.unit <> 'KT'
      GROUP BY ALL)
