WITH weighed AS (
    SELECT doc_id, sum(p.weight) AS weight FROM lines l JOIN products p USING (product_id) WHERE l.usage = 'R' GROUP BY doc_id
)
SELECT doc_id, order_ref, weight, freight, carrier_charge, freight - carrier_charge AS difference,
       (freight < carrier_charge) IS TRUE AS is_loss, (freight = 0) IS TRUE AS free_shipping,
       CASE sign(weight - volumetric_weight) WHEN -1 THEN 'L' WHEN 1 THEN 'H' END
       || CASE sign(weight - carrier_weight) WHEN -1 THEN 'L' WHEN 1 THEN 'H' END
       || CASE sign(freight - carrier_charge) WHEN -1 THEN 'L' WHEN 1 THEN 'H' END AS problem
FROM sales JOIN order_control USING (order_number) JOIN weighed USING (doc_id)
WHERE carrier_charge IS NOT NULL AND order_number IN (SELECT order_number FROM main_flow WHERE code = 'T')
