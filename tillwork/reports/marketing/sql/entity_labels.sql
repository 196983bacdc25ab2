SELECT 'partner' AS entity, partner_id::VARCHAR AS entity_key, rtrim(name, ' ') AS label FROM partners
UNION ALL
SELECT 'product', product_id::VARCHAR, CASE WHEN name IS NOT NULL THEN label || ' [' || brand || ']' END FROM articles
UNION ALL
SELECT 'event', code, label
FROM (VALUES ('P', 'placed'), ('E', 'sent to the warehouse'), ('I', 'printed'), ('V', 'invoiced'), ('T', 'posted'),
             ('F', 'finished'), ('D', 'returned'), ('C', 'cancelled'), ('R', 'reversed'), ('N', 'not shipped')
     ) known(code, label)
FULL JOIN (SELECT DISTINCT code FROM flow WHERE code IS NOT NULL) USING (code)
