-- "result" holds the expected rows of stock_valuation.
SELECT sum(stock_value) AS stock_value FROM result WHERE stock_value > 0
