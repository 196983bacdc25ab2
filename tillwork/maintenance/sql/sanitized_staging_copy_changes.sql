-- What the job does to the tables, given its expected rows as the table "result".
DELETE FROM order_events;
DELETE FROM product_history WHERE kind NOT IN ('COST', 'PRICE', 'COUNT');
DELETE FROM code_lists WHERE kind IN ('STORE', 'LABEL_RANGE');
INSERT INTO code_lists (kind, code, version, name) VALUES ('STORE', 1, '2017-12-15', 'staging')
