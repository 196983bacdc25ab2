-- "result" holds the expected rows of invoice_tax_reconciliation.
SELECT date_trunc('month', doc_date)::DATE AS month, count(*) AS invoices, sum(total) AS total,
       sum(icms_base) AS icms_base, sum(icms) AS icms, sum(line_icms_base) AS line_icms_base,
       sum(line_icms) AS line_icms
FROM result GROUP BY ALL
