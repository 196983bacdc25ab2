WITH levied AS (
    SELECT doc_id, item.incidence, base, round(base::DECIMAL(20, 2) * item.rate * 0.01, 2) AS amount
    FROM (SELECT doc_id, CASE WHEN unit = 'KT' THEN 0 ELSE icms_base END AS base, unnest(taxes) AS item FROM lines)
    WHERE (item.tax = 1 AND item.incidence = 0) IS NOT TRUE AND (item.incidence = 3) IS NOT TRUE
)
SELECT h.doc_id, (SELECT sum(net) FROM lines l WHERE l.doc_id = h.doc_id AND l.unit <> 'KT') AS total,
       sum(t.base) FILTER (t.incidence = 1) AS icms_base, round(sum(t.base) FILTER (t.incidence = 1) * 0.18, 2) AS icms,
       count(t.doc_id) AS tax_rows, sum(t.amount) AS tax_amount
FROM live h LEFT JOIN levied t ON t.doc_id = h.doc_id
WHERE h.op = 550 AND h.freight > 0 AND h.einvoice_status <> 'A'
GROUP BY h.doc_id
