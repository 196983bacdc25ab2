-- What the job does to the tables, given its expected rows as the table "result".
INSERT INTO code_lists
SELECT c.* REPLACE (day AS version)
FROM result JOIN code_lists c ON kind = 'STATISTIC' AND code = counter AND c.version::DATE = source_day
WHERE day > source_day QUALIFY c.version = max(c.version) OVER (PARTITION BY counter, day)
