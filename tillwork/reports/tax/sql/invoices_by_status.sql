SELECT verdict, instrument_group, count(*) AS invoices, sum(total) AS total
FROM (SELECT DISTINCT v.doc_id, v.total, c.code_group AS instrument_group,
             CASE WHEN v.einvoice_status = 'A' THEN 'approved' ELSE 'error' END AS verdict
      FROM live v
      JOIN sales o USING (order_number)
      JOIN instalments i ON i.doc_id = o.doc_id
      JOIN latest c ON c.kind = 'INSTRUMENT' AND c.code = i.instrument_code
      WHERE v.op = 550 AND c.code_group IS NOT NULL)
GROUP BY ALL
