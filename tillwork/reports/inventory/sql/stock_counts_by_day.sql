-- "result" holds the expected rows of countable_products.
SELECT last_count::DATE AS day, count(*) AS products FROM result
WHERE last_count IS NOT NULL GROUP BY ALL
