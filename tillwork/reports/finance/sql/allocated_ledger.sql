WITH booked AS (
    SELECT *, amount_settled::DECIMAL(20, 2) * direction AS worth FROM instalments
    WHERE settled_at IS NOT NULL AND NOT is_forecast AND account_code IN (4, 5, 7, 8, 11, 16, 17, 18, 19, 26, 27)
),
pieces AS (
    SELECT settled_at, nature_code, piece.center_code, direction, worth * piece.share * 0.01 AS worth
    FROM (SELECT *, unnest(allocations) AS piece FROM booked WHERE is_allocated)
    UNION ALL
    SELECT settled_at, nature_code, center_code, direction, worth FROM booked WHERE is_allocated IS NOT TRUE
)
SELECT date_trunc('month', settled_at)::DATE AS month, nature_code, center_code, direction,
       left(abs(center_code)::VARCHAR, 1)::INT * 10000 AS root_center, n.parent_code AS parent_nature,
       round(sum(worth), 2) AS amount
FROM pieces p LEFT JOIN latest n ON n.kind = 'NATURE' AND n.code = p.nature_code
GROUP BY ALL
