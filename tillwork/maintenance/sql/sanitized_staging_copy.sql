SELECT 'doc_headers' AS table_name, count(*) AS source_rows, count(*) AS copied_rows FROM doc_headers
UNION ALL SELECT 'doc_lines', count(*), count(*) FROM doc_lines
UNION ALL SELECT 'instalments', count(*), count(*) FROM instalments
UNION ALL SELECT 'products', count(*), count(*) FROM products
UNION ALL SELECT 'kit_components', count(*), count(*) FROM kit_components
UNION ALL SELECT 'stock_levels', count(*), count(*) FROM stock_levels
UNION ALL SELECT 'partners', count(*), count(*) FROM partners
UNION ALL SELECT 'order_control', count(*), count(*) FROM order_control
UNION ALL SELECT 'signups', count(*), count(*) FROM signups
UNION ALL SELECT 'order_events', count(*), 0 FROM order_events
UNION ALL SELECT 'product_history', count(*), count(*) FILTER (kind IN ('COST', 'PRICE', 'COUNT')) FROM product_history
UNION ALL SELECT 'code_lists', count(*), count(*) FILTER (kind NOT IN ('STORE', 'LABEL_RANGE')) + 1 FROM code_lists
