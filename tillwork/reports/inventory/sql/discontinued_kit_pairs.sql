WITH lingering AS (
    SELECT product_id FROM products
    WHERE is_active AND name ILIKE 'D.%'
      AND (telesales OR product_id IN (SELECT product_id FROM offers WHERE listed IN ('S', 'SIM')))
)
SELECT *
FROM (SELECT kit_id, component_id, kit_id IN (FROM lingering) AS kit_lingers,
             component_id IN (FROM lingering) AS component_lingers
      FROM kit_components)
WHERE kit_lingers OR component_lingers
