WITH typed AS (
    SELECT subscription_id, nullif(rtrim(left(upper(city), 19), ' '), '') AS city,
           nullif(rtrim(left(upper(district), 19), ' '), '') AS district,
           nullif(rtrim(left(upper(street), 59), ' '), '') AS street,
           nullif(rtrim(upper(postcode), ' '), '') AS postcode, nullif(rtrim(upper(state), ' '), '') AS state
    FROM signups WHERE is_pending IS NOT FALSE
),
places AS (SELECT * REPLACE (upper(rtrim(name, ' ')) AS name) FROM latest),
found AS (
    SELECT *, coalesce((SELECT max(parent_code) FROM places WHERE kind = 'POSTCODE' AND name = postcode),
                       (SELECT max(code) FROM places WHERE kind = 'CITY' AND name = city AND tag = state)) AS known_city,
           (SELECT max(code) FROM places WHERE kind = 'DISTRICT' AND name = district) AS known_district,
           (SELECT max(code) FROM places WHERE kind = 'STREET' AND name = street) AS known_street
    FROM typed
),
needs AS (
    SELECT *, CASE WHEN known_city IS NULL AND city IS NOT NULL AND state IS NOT NULL
                   THEN min(subscription_id) OVER (PARTITION BY city, state, known_city) END AS city_since,
           CASE WHEN known_district IS NULL AND district IS NOT NULL
                THEN min(subscription_id) OVER (PARTITION BY district) END AS district_since,
           CASE WHEN known_street IS NULL AND street IS NOT NULL
                THEN min(subscription_id) OVER (PARTITION BY street) END AS street_since
    FROM found
)
SELECT subscription_id,
       CASE WHEN city_since IS NULL THEN known_city
            ELSE (SELECT coalesce(max(code), 0) FROM places WHERE kind = 'CITY')
                 + dense_rank() OVER (ORDER BY city_since NULLS LAST) END::INT AS city_code,
       CASE WHEN district_since IS NULL THEN known_district
            ELSE (SELECT coalesce(max(code), 0) FROM places WHERE kind = 'DISTRICT')
                 + dense_rank() OVER (ORDER BY district_since NULLS LAST) END::INT AS district_code,
       CASE WHEN street_since IS NULL THEN known_street
            ELSE (SELECT coalesce(max(code), 0) FROM places WHERE kind = 'STREET')
                 + dense_rank() OVER (ORDER BY street_since NULLS LAST) END::INT AS street_code
FROM needs
