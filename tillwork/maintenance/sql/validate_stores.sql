WITH stores AS (SELECT code, tag, code_group IS NOT DISTINCT FROM 'DELETED' AS deleted FROM latest WHERE kind = 'STORE')
SELECT code AS store_code, 'deleted' AS rule, tag AS prefix FROM stores WHERE deleted
UNION ALL
SELECT code, 'prefix_length', tag FROM stores WHERE NOT deleted AND length(tag) <> 2
UNION ALL
SELECT code, 'prefix_shared', tag FROM stores s
WHERE NOT deleted AND EXISTS (FROM stores o WHERE o.tag = s.tag AND o.code <> s.code AND NOT o.deleted)
