-- "result" holds the expected rows of freight_audit.
SELECT problem, count(*) AS orders FROM result GROUP BY ALL
