WITH attributed AS (
    SELECT source, medium, campaign, total, freight FROM live JOIN first_control USING (order_number)
    WHERE op = 502 AND payment_status = 'E' AND source IS NOT NULL
)
SELECT grain, source, medium, campaign, count(*) AS orders, sum(total - freight) AS goods, sum(freight) AS freight,
       sum(total) AS total, sum(total)::DOUBLE / count(*) AS average
FROM (SELECT 'campaign' AS grain, * FROM attributed
      UNION ALL
      SELECT 'source', source, NULL, NULL, total, freight FROM attributed)
GROUP BY ALL
