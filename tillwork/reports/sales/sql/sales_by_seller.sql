WITH league AS (
    SELECT h.doc_month AS month, upper(rtrim(s.name, ' ')) AS nickname, s.code_group AS sector, count(*) AS orders,
           coalesce(sum(h.total), 0) AS total,
           coalesce(sum(h.total) FILTER (h.payment_status = 'E'), 0) AS paid_total
    FROM sales h JOIN latest s ON s.kind = 'SELLER' AND s.code = h.seller_code
    WHERE h.seller_code <> 22
    GROUP BY ALL
)
SELECT *, (SELECT 1 + count(*) FROM league b WHERE b.month IS NOT DISTINCT FROM a.month AND b.total > a.total)::INT AS place
FROM league a
