WITH daily AS (
    SELECT op, doc_date, count(*) AS orders, sum(coalesce(total, 0)) AS total
    FROM sales WHERE doc_date IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT sum(b.total) FROM daily b WHERE b.op = a.op AND b.doc_date <= a.doc_date) AS running_total,
       CASE WHEN total >= 35000 THEN 4 WHEN total >= 25000 THEN 3 WHEN total >= 15000 THEN 2
            WHEN total >= 5000 THEN 1 ELSE 0 END AS band
FROM daily a
