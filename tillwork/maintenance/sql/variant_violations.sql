-- "result" holds the expected rows of validate_product_variants.
SELECT * FROM result
