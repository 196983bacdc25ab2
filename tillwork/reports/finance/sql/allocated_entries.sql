WITH booked AS (
    SELECT * FROM instalments
    WHERE settled_at IS NOT NULL AND NOT is_forecast AND account_code IN (4, 5, 7, 8, 11, 16, 17, 18, 19, 26, 27)
)
SELECT entry_id, settled_at, nature_code, direction, piece.center_code, piece.share,
       amount_settled::DECIMAL(20, 2) * direction * piece.share * 0.01 AS amount
FROM (SELECT *, unnest(allocations) AS piece FROM booked WHERE is_allocated)
UNION ALL
SELECT entry_id, settled_at, nature_code, direction, center_code, 100, amount_settled * direction
FROM booked WHERE is_allocated IS NOT TRUE
