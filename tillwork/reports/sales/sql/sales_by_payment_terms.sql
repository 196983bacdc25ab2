WITH termed AS (
    SELECT h.total, t.name, t.parent_code
    FROM sales h LEFT JOIN codes t ON t.kind = 'TERMS' AND t.code = h.terms AND t.version = h.terms_version
)
SELECT 'terms' AS dimension, rtrim(replace(replace(upper(name), ' MASTER/DINERS', ''), ' VISA/AMEX', ''), ' ') AS label,
       count(*) AS orders, sum(total) AS total
FROM termed GROUP BY ALL
UNION ALL
SELECT 'instrument', upper(rtrim(i.name, ' ')), count(*), sum(t.total)
FROM termed t LEFT JOIN latest i ON i.kind = 'INSTRUMENT' AND i.code = t.parent_code GROUP BY ALL
