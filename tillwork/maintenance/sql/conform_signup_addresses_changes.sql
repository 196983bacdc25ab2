-- What the job does to the tables, given its expected rows as the table "result".
INSERT INTO code_lists (kind, code, version, name, tag)
SELECT DISTINCT kind, code, TIMESTAMP '2017-12-15', rtrim(upper(name), ' '), rtrim(upper(tag), ' ')
FROM (SELECT unnest(['CITY', 'DISTRICT', 'STREET']) AS kind, unnest([city_code, district_code, street_code]) AS code,
             unnest([left(city, 19), left(district, 19), left(street, 59)]) AS name, unnest([state]) AS tag
      FROM result JOIN signups USING (subscription_id)) wanted
WHERE code > (SELECT max(code) FROM code_lists WHERE kind = wanted.kind)
