WITH posted AS (SELECT order_number, min(event_at)::DATE AS day FROM main_flow WHERE code = 'T' GROUP BY ALL)
SELECT grain, CASE grain WHEN 'day' THEN day ELSE date_trunc('month', day)::DATE END AS period,
       count(*) AS shipments, coalesce(sum(freight), 0) AS billed, sum(carrier_charge) AS charged,
       coalesce(sum(freight - carrier_charge), 0) AS difference,
       count(*) FILTER (freight < carrier_charge) AS losses, count(*) FILTER (freight = 0) AS free_shipments,
       coalesce(sum(carrier_charge) FILTER (freight = 0), 0) AS free_charged
FROM sales JOIN control USING (order_number) JOIN posted USING (order_number), (VALUES ('day'), ('month')) grains(grain)
WHERE carrier_charge IS NOT NULL AND day IS NOT NULL
  AND doc_id IN (SELECT doc_id FROM lines l JOIN products USING (product_id) WHERE l.usage = 'R')
GROUP BY ALL
