WITH snapshots AS (SELECT * FROM code_lists WHERE kind = 'STATISTIC'),
calendar AS (
    SELECT code AS counter,
           unnest(generate_series(min(version)::DATE, (SELECT max(version)::DATE FROM snapshots), INTERVAL 1 DAY))::DATE AS day
    FROM snapshots GROUP BY code
)
SELECT counter, day, amount, version::DATE AS source_day
FROM calendar JOIN snapshots ON code = counter AND version::DATE <= day
QUALIFY version = max(version) OVER (PARTITION BY counter, day)
