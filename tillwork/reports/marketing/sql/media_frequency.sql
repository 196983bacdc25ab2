WITH shown AS (
    SELECT p.product_id, s.status, s.starts_at::DATE - DATE '2017-12-15' AS days_ahead
    FROM (SELECT product_id, product_id AS featured FROM products
          UNION
          SELECT component_id, kit_id FROM kit_components WHERE component_id IN (SELECT product_id FROM products)) p
    JOIN slots s ON s.product_id = p.featured
)
SELECT product_id, 'aired' AS kind, days, count(*) AS slots
FROM (SELECT *, unnest([7, 15, 30, 45, 60, 120, 150, 180]) AS days FROM shown WHERE status LIKE 'R%')
WHERE days_ahead > -days AND days_ahead <= 0 GROUP BY ALL
UNION ALL
SELECT product_id, 'planned', days, count(*)
FROM (SELECT *, unnest([7, 15, 30]) AS days FROM shown WHERE status LIKE 'P%')
WHERE days_ahead BETWEEN -1 AND days GROUP BY ALL
