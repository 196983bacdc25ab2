-- "result" holds the expected rows of freight_audit.
SELECT sum(freight) AS billed, sum(carrier_charge) AS charged FROM result
