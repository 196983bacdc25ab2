SELECT doc_date, op, seller_code,
       (SELECT parent_code FROM latest WHERE kind = 'SELLER' AND code = seller_code) AS supervisor_code,
       count(*) AS documents, sum(total) AS total
FROM live
WHERE doc_date IS NOT NULL
GROUP BY doc_date, op, seller_code
