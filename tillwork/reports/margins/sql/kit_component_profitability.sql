SELECT *, price - icms - pis - cofins - overhead - cost AS profit
FROM (SELECT k.kit_id, k.component_id, k.price,
             CASE WHEN p.icms_group IN (1, 2) THEN 0 ELSE round(k.price * 0.18, 2) END AS icms,
             CASE WHEN p.pis_group = 'ISENTO' THEN 0 ELSE round(k.price * 0.0065, 2) END AS pis,
             CASE WHEN p.cofins_group = 'ISENTO' THEN 0 ELSE round(k.price * 0.03, 2) END AS cofins,
             round(k.price * 0.15, 2) AS overhead, round(coalesce(c.cost, 0), 2) AS cost
      FROM (SELECT * REPLACE (coalesce(price, 0) AS price) FROM kit_components) k
      JOIN articles p ON p.product_id = k.component_id
      LEFT JOIN costs c USING (product_id))
