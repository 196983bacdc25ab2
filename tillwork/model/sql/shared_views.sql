-- The views on which every expected-result statement builds, in DuckDB's dialect.
WITH headers AS (
    SELECT * REPLACE (upper(rtrim(payment_status, ' ')) AS payment_status,
                      upper(rtrim(status, ' ')) AS status,
                      upper(rtrim(einvoice_status, ' ')) AS einvoice_status),
           date_trunc('month', doc_date)::DATE AS doc_month
    FROM doc_headers
),
live AS (SELECT * FROM headers WHERE cancelled_at IS NULL),
all_sales AS (SELECT * FROM headers WHERE op IN (500, 501, 502, 503, 515)),
sales AS (SELECT * FROM all_sales WHERE cancelled_at IS NULL),
lines AS (
    SELECT * REPLACE (upper(rtrim(unit, ' ')) AS unit, upper(rtrim(usage, ' ')) AS usage),
           amount - discount AS net
    FROM doc_lines
),
articles AS (
    SELECT * REPLACE (upper(rtrim(brand, ' ')) AS brand,
                      upper(rtrim(unit, ' ')) AS unit,
                      upper(rtrim(usage, ' ')) AS usage,
                      upper(rtrim(pis_group, ' ')) AS pis_group,
                      upper(rtrim(cofins_group, ' ')) AS cofins_group),
           rtrim(concat(rtrim(name, ' '), ' ', rtrim(complement, ' ')), ' ') AS label
    FROM products
),
offers AS (
    SELECT product_id, listing_no::INT AS listing_no, item.store_code, item.price, item.stock_percent,
           upper(rtrim(item.listed, ' ')) AS listed
    FROM (SELECT product_id, unnest(listings) AS item, generate_subscripts(listings, 1) AS listing_no FROM products)
),
slots AS (
    SELECT product_id, slot_no::INT AS slot_no, slot.starts_at, slot.ends_at, slot.is_live, slot.calls,
           slot.order_count, slot.conversion, slot.sponsors,
           upper(rtrim(slot.channel, ' ')) AS channel,
           upper(rtrim(slot.phone_number, ' ')) AS phone_number,
           upper(rtrim(slot.campaign_type, ' ')) AS campaign_type,
           upper(rtrim(slot.status, ' ')) AS status
    FROM (SELECT product_id, unnest(tv_slots) AS slot, generate_subscripts(tv_slots, 1) AS slot_no FROM products)
),
control AS (
    SELECT * REPLACE (upper(rtrim(source, ' ')) AS source,
                      upper(rtrim(medium, ' ')) AS medium,
                      upper(rtrim(campaign, ' ')) AS campaign)
    FROM order_control
),
first_control AS (SELECT * FROM control QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY order_ref) = 1),
flow AS (SELECT * REPLACE (upper(rtrim(code, ' ')) AS code) FROM order_events),
main_flow AS (SELECT * FROM flow WHERE reshipment_no IS NULL),
codes AS (
    SELECT * REPLACE (upper(rtrim(code_group, ' ')) AS code_group, upper(rtrim(tag, ' ')) AS tag) FROM code_lists
),
latest AS (SELECT * FROM codes QUALIFY row_number() OVER (PARTITION BY kind, code ORDER BY version DESC) = 1),
costs AS (
    SELECT product_id, amount::DECIMAL(20, 4) AS cost FROM product_history WHERE kind = 'COST'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY logged_at DESC NULLS LAST, amount DESC NULLS LAST) = 1
),
prices AS (
    SELECT product_id, amount AS price FROM product_history WHERE kind = 'PRICE'
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY logged_at DESC NULLS LAST, list_no DESC NULLS LAST, amount DESC NULLS LAST) = 1
),
stock AS (
    SELECT product_id, coalesce(sum(on_hand), 0) AS on_hand, coalesce(sum(reserved), 0) AS reserved,
           coalesce(sum(on_hand), 0) - coalesce(sum(reserved), 0) AS balance,
           sum(min_stock) AS minimum, max(last_count) AS last_count
    FROM stock_levels GROUP BY product_id
),
kit_cover AS (
    SELECT k.kit_id, k.component_id, k.quantity, coalesce(s.balance, 0) AS balance,
           floor((coalesce(s.balance, 0) * 10000)::BIGINT / (k.quantity * 10000)::BIGINT)::BIGINT AS covers,
           CASE WHEN p.may_go_negative THEN 1000 ELSE covers END AS usable
    FROM kit_components k
    LEFT JOIN stock s ON s.product_id = k.component_id
    LEFT JOIN products p ON p.product_id = k.component_id
    WHERE k.quantity > 0
),
availability AS (
    SELECT p.product_id,
           coalesce(CASE WHEN p.unit = 'KT' THEN (SELECT min(usable) FROM kit_cover WHERE kit_id = p.product_id)
                         ELSE s.balance END, 0) AS available
    FROM articles p LEFT JOIN stock s USING (product_id)
),
reservations AS (
    SELECT l.product_id, sum(l.quantity) AS reservation
    FROM live h
    JOIN lines l USING (doc_id)
    JOIN codes o ON o.kind = 'OPERATION' AND o.code = h.op AND o.version = h.op_version
    WHERE h.is_open AND h.doc_date >= DATE '2017-09-17' AND o.tag = 'R'
    GROUP BY l.product_id
),
own_touches AS (
    SELECT l.product_id, max(h.changed_at) AS changed_at FROM headers h JOIN lines l USING (doc_id) GROUP BY ALL
),
touches AS (
    SELECT product_id, changed_at FROM own_touches
    UNION ALL
    SELECT k.kit_id, t.changed_at FROM own_touches t JOIN kit_components k ON k.component_id = t.product_id
)
