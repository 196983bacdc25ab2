-- "result" holds the expected rows of payables_by_document.
SELECT week, due_date, sum(entries)::BIGINT AS entries, sum(actual) AS actual, sum(forecast) AS forecast,
       sum(total) AS total
FROM result GROUP BY ALL
