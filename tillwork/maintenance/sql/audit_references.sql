WITH named(link, target, value) AS (
    SELECT 'doc_headers.source_doc_id', 'document', source_doc_id::VARCHAR FROM doc_headers
    UNION ALL SELECT 'doc_lines.doc_id', 'document', doc_id FROM doc_lines
    UNION ALL SELECT 'instalments.doc_id', 'document', doc_id FROM instalments
    UNION ALL SELECT 'order_events.doc_id', 'document', doc_id FROM order_events
    UNION ALL SELECT 'doc_headers.partner_id', 'partner', partner_id FROM doc_headers
    UNION ALL SELECT 'instalments.partner_id', 'partner', partner_id FROM instalments
    UNION ALL SELECT 'order_control.partner_id', 'partner', partner_id FROM order_control
    UNION ALL SELECT 'products.author_id', 'partner', author_id FROM products
    UNION ALL SELECT 'doc_lines.product_id', 'product', product_id FROM doc_lines
    UNION ALL SELECT 'products.parent_id', 'product', parent_id FROM products
    UNION ALL SELECT 'kit_components.kit_id', 'product', kit_id FROM kit_components
    UNION ALL SELECT 'kit_components.component_id', 'product', component_id FROM kit_components
    UNION ALL SELECT 'stock_levels.product_id', 'product', product_id FROM stock_levels
    UNION ALL SELECT 'product_history.product_id', 'product', product_id FROM product_history
    UNION ALL SELECT 'order_events.order_ref', 'order', order_ref FROM order_events
    UNION ALL SELECT 'doc_headers.op_version', 'OPERATION', op || ' ' || op_version FROM doc_headers
    UNION ALL SELECT 'doc_headers.terms_version', 'TERMS', terms || ' ' || terms_version FROM doc_headers
),
existing(target, value) AS (
    SELECT 'document', doc_id::VARCHAR FROM doc_headers
    UNION ALL SELECT 'partner', partner_id FROM partners
    UNION ALL SELECT 'product', product_id FROM products
    UNION ALL SELECT 'order', order_ref FROM order_control
    UNION ALL SELECT kind, code || ' ' || version FROM code_lists WHERE kind IN ('OPERATION', 'TERMS')
)
SELECT link, count(*) AS row_count, count(*) FILTER (n.value IS NULL) AS null_rows,
       count(n.value) FILTER (e.value IS NULL) AS broken_rows,
       count(DISTINCT n.value) FILTER (e.value IS NULL) AS missing_keys
FROM named n LEFT JOIN existing e ON e.target = n.target AND e.value = n.value
GROUP BY link
