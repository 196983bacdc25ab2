-- What the job does to the tables, given its expected rows as the table "result".
CREATE TABLE reopened AS
SELECT doc_id FROM doc_headers
WHERE cancelled_at IS NULL AND op IN (500, 501, 502, 503, 515) AND NOT is_open AND order_number IN (
    SELECT order_number FROM order_events WHERE reshipment_no IS NULL AND code = 'R'
    EXCEPT SELECT order_number FROM order_events WHERE reshipment_no IS NULL AND code = 'V');
UPDATE doc_headers SET is_open = true, payment_status = 'P' WHERE doc_id IN (FROM reopened);
UPDATE doc_headers SET source_doc_id = NULL WHERE source_doc_id IN (FROM reopened);
UPDATE doc_lines SET is_open = true, delivered = 0 WHERE doc_id IN (FROM reopened);
UPDATE products SET is_active = true WHERE product_id IN (SELECT product_id FROM result WHERE reactivated);
UPDATE stock_levels SET on_hand = on_hand + added, reserved = reserved + added
FROM (SELECT DISTINCT product_id, added FROM result) r WHERE r.product_id = stock_levels.product_id;
INSERT INTO stock_levels SELECT product_id, 1, 0, added, added, NULL, NULL FROM result WHERE action = 'insert'
