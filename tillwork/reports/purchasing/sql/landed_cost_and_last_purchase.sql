WITH bought AS (
    SELECT l.product_id, sum(l.quantity) AS quantity, sum(l.amount) AS amount, sum(l.icms) AS icms, sum(l.ipi) AS ipi,
           sum(l.substitution_tax) AS substitution_tax, sum(l.amount + l.ipi + l.substitution_tax) AS landed_cost
    FROM live h JOIN lines l USING (doc_id)
    WHERE h.op BETWEEN 100 AND 111 AND l.product_id IS NOT NULL GROUP BY l.product_id
),
received AS (
    SELECT l.product_id, h.doc_date AS last_date, l.unit_price AS last_unit_price, l.quantity AS last_quantity
    FROM live h JOIN lines l USING (doc_id)
    WHERE h.op BETWEEN 100 AND 120 AND h.doc_date BETWEEN DATE '2017-06-19' AND DATE '2017-12-15'
    QUALIFY row_number() OVER (PARTITION BY l.product_id ORDER BY h.doc_date DESC, doc_id DESC, l.line_no DESC) = 1
)
SELECT * FROM bought LEFT JOIN received USING (product_id)
