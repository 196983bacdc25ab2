SELECT h.doc_id, h.doc_date, h.total, h.icms_base, h.icms, sum(l.icms_base) AS line_icms_base, sum(l.icms) AS line_icms,
       h.icms - sum(l.icms) AS gap
FROM live h LEFT JOIN lines l ON l.doc_id = h.doc_id AND l.unit <> 'KT'
WHERE h.op = 550 AND h.einvoice_status = 'A' AND h.einvoice_env = 1
GROUP BY h.doc_id, h.doc_date, h.total, h.icms_base, h.icms
