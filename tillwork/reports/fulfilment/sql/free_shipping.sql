-- "result" holds the expected rows of freight_audit.
SELECT count(*) AS free_orders, sum(carrier_charge) AS carrier_charge, avg(carrier_charge) AS mean_carrier_charge,
       (SELECT count(*) FROM result WHERE freight > 0) AS charged_orders
FROM result WHERE freight = 0
