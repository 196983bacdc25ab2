SELECT l.product_id, coalesce(sum(l.quantity), 0) AS quantity, coalesce(sum(l.held), 0) AS held,
       count(DISTINCT doc_id) FILTER (l.held > 0) AS held_documents, count(DISTINCT h.source_doc_id) AS source_orders,
       (SELECT count(DISTINCT o.doc_id) FROM live o JOIN lines ol USING (doc_id)
        WHERE ol.product_id = l.product_id AND o.is_open AND (o.op BETWEEN 500 AND 505 OR o.op = 515)) AS open_documents,
       coalesce(s.balance, 0) AS balance
FROM live h JOIN lines l USING (doc_id) LEFT JOIN stock s USING (product_id)
WHERE h.op = 505 AND l.is_open AND (l.usage = 'D' OR l.usage = 'R' AND l.unit <> 'KT') AND l.product_id IS NOT NULL
GROUP BY l.product_id, s.balance
