WITH costed AS (
    SELECT doc_id, round(sum(quantity * cost), 2) AS cost
    FROM lines LEFT JOIN costs USING (product_id) WHERE unit <> 'KT' OR unit = 'KT' AND usage = 'D' GROUP BY doc_id
)
SELECT doc_id, cost, carrier_charge, total - freight - cost AS goods_margin,
       (total - freight)::DOUBLE / (CASE WHEN cost = 0 THEN 0.01 ELSE cost END)::DOUBLE AS goods_markup,
       total - cost - carrier_charge AS delivered_margin,
       total::DOUBLE / (CASE WHEN cost + carrier_charge = 0 THEN 0.01 ELSE cost + carrier_charge END)::DOUBLE
           AS delivered_markup
FROM sales JOIN costed USING (doc_id) LEFT JOIN first_control USING (order_number)
