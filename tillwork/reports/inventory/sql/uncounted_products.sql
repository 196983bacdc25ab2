-- "result" holds the expected rows of countable_products.
SELECT * EXCLUDE (last_count) FROM result WHERE last_count IS NULL
