SELECT *, greatest(demand - on_hand, 0) AS shortfall
FROM (SELECT product_id, p.location_code, count(DISTINCT doc_id) AS pick_lists, count(*) AS line_count,
             coalesce(sum(l.quantity), 0) AS demand, coalesce(s.on_hand, 0) AS on_hand
      FROM live h JOIN lines l USING (doc_id) JOIN products p USING (product_id) LEFT JOIN stock s USING (product_id)
      WHERE h.op = 505 AND h.doc_date >= DATE '2016-03-16' AND l.unit <> 'KT'
        AND EXISTS (FROM main_flow e WHERE e.order_number = h.order_number AND e.code IN ('E', 'I'))
        AND NOT EXISTS (FROM main_flow e WHERE e.order_number = h.order_number AND e.code IN ('V', 'T', 'N'))
      GROUP BY product_id, p.location_code, s.on_hand)
