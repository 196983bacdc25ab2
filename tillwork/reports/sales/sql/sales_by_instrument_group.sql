SELECT instrument_group, count(*) AS orders, sum(total) AS total, sum(total - freight) AS goods
FROM (SELECT DISTINCT h.doc_id, h.total, h.freight, c.code_group AS instrument_group
      FROM sales h
      JOIN instalments i USING (doc_id)
      JOIN latest c ON c.kind = 'INSTRUMENT' AND c.code = i.instrument_code
      WHERE h.payment_status = 'E' AND c.code_group IS NOT NULL)
GROUP BY ALL
