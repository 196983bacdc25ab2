SELECT *, total::DOUBLE / orders AS avg_total, freight::DOUBLE / orders AS avg_freight,
       goods::DOUBLE / orders AS avg_goods
FROM (SELECT doc_month AS month, op, payment_status, count(*) AS orders, sum(total) AS total,
             sum(freight) AS freight, sum(total - freight) AS goods
      FROM sales GROUP BY ALL)
