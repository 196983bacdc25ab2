SELECT h.doc_id, h.total, h.freight, h.auth_code, rtrim(t.name, ' ') AS terms_name, rtrim(m.name, ' ') AS mode_name,
       coalesce((SELECT k.ship_label FROM live k WHERE k.op = 505 AND k.source_doc_id = h.doc_id
                 AND k.ship_label IS NOT NULL ORDER BY k.doc_id DESC LIMIT 1), h.ship_label) AS ship_label
FROM live h
LEFT JOIN codes t ON t.kind = 'TERMS' AND t.code = h.terms AND t.version = h.terms_version
LEFT JOIN latest m ON m.kind = 'MODE' AND m.code = h.mode_code
WHERE h.op IN (500, 501, 502, 503, 504, 510, 515)
