-- "result" holds the expected rows of royalty_statement.
SELECT basis, author_id, sum(quantity) AS quantity, sum(amount) AS amount, sum(royalty) AS royalty
FROM result GROUP BY ALL
