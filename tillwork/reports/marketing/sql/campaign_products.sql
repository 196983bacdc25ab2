-- "result" holds the expected rows of attributed_orders.
SELECT source, medium, campaign, product_id, sum(net) AS net, sum(quantity) AS quantity
FROM result JOIN lines USING (doc_id) WHERE usage = 'R' GROUP BY ALL
