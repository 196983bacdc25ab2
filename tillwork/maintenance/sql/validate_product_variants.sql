WITH family AS (
    SELECT p.*, h.product_id AS head_id, h.parent_id AS head_parent, h.is_variant AS head_is_variant, h.name AS head_name
    FROM products p LEFT JOIN products h ON h.product_id = p.parent_id
    WHERE p.parent_id IS NOT NULL
)
SELECT product_id, 'id_below_parent' AS rule FROM family WHERE product_id < parent_id
UNION ALL SELECT product_id, 'not_variant' FROM family WHERE NOT is_variant
UNION ALL SELECT product_id, 'parent_not_variant' FROM family WHERE head_id <> product_id AND NOT head_is_variant
UNION ALL SELECT product_id, 'parent_has_parent' FROM family WHERE head_parent <> head_id
UNION ALL SELECT product_id, 'parent_not_self_linked' FROM family WHERE head_id IS NULL OR head_parent IS NULL
UNION ALL SELECT product_id, 'name_differs' FROM family WHERE upper(rtrim(name, ' ')) <> upper(rtrim(head_name, ' '))
UNION ALL SELECT product_id, 'too_many_variants' FROM family f
          WHERE (SELECT count(*) FROM products s WHERE s.parent_id = f.parent_id AND s.is_active) > 50
UNION ALL SELECT product_id, 'missing_parent' FROM products WHERE parent_id IS NULL AND is_variant
