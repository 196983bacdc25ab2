SELECT CASE WHEN (h.op BETWEEN 150 AND 154 OR h.op = 550 OR h.op BETWEEN 554 AND 556 OR h.op BETWEEN 559 AND 563)
                 AND h.einvoice_status = 'A' THEN 'debit'
            WHEN h.op BETWEEN 100 AND 111 AND h.status = 'L'
                 OR h.op IN (600, 604) AND h.einvoice_status = 'A' THEN 'credit' END AS side,
       h.doc_month AS month, o.code_group AS op_group, c.tag AS state, count(*) AS documents, sum(total) AS total,
       sum(icms_base) AS icms_base, sum(icms) AS icms, sum(difal_dest) AS difal_dest, sum(difal_origin) AS difal_origin
FROM live h
JOIN codes o ON o.kind = 'OPERATION' AND o.code = h.op AND o.version = h.op_version
LEFT JOIN partners p USING (partner_id)
LEFT JOIN latest c ON c.kind = 'CITY' AND c.code = p.city_code
WHERE side IS NOT NULL
GROUP BY ALL
