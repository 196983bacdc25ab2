WITH states AS (
    SELECT partner_id, access_level, registered_at,
           unnest(access_states, recursive := true), generate_subscripts(access_states, 1) AS place
    FROM partners
),
daily AS (
    SELECT *, unnest(generate_series(registered_at::DATE, DATE '2017-12-15', INTERVAL 1 DAY))::DATE AS day FROM states
)
SELECT day, access_level, state, count(*) AS accounts
FROM (SELECT * FROM daily WHERE ended_at IS NULL OR ended_at::DATE > day
      QUALIFY row_number() OVER (PARTITION BY partner_id, day ORDER BY ended_at NULLS LAST, place DESC) = 1)
GROUP BY ALL
