WITH bought AS (
    SELECT partner_id, h.doc_month, rtrim(coalesce(p.legal_name, p.name), ' ') AS supplier,
           CASE WHEN h.op >= 100 THEN h.total END AS invoiced, CASE WHEN h.op < 100 THEN h.total END AS ordered
    FROM live h JOIN partners p USING (partner_id)
    WHERE h.op BETWEEN 100 AND 111 OR h.op BETWEEN 50 AND 55 OR h.op = 57
)
SELECT 'month' AS grain, partner_id, doc_month AS month, supplier,
       coalesce(sum(invoiced), 0) AS invoiced, coalesce(sum(ordered), 0) AS ordered
FROM bought GROUP BY partner_id, doc_month, supplier
UNION ALL
SELECT 'supplier', partner_id, NULL, supplier, coalesce(sum(invoiced), 0), coalesce(sum(ordered), 0)
FROM bought GROUP BY partner_id, supplier
UNION ALL
SELECT 'all', NULL, NULL, NULL, coalesce(sum(invoiced), 0), coalesce(sum(ordered), 0) FROM bought
