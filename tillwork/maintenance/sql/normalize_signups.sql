SELECT subscription_id, rtrim(left(upper(name), 39), ' ') AS name, regexp_replace(tax_id, '[./-]', '', 'g') AS tax_id,
       rtrim(left(upper(street), 59), ' ') AS street,
       CASE WHEN house_number IS NULL OR rtrim(house_number, ' ') = '0' THEN 'S/N' ELSE house_number END AS house_number,
       rtrim(left(upper(complement), 29), ' ') AS complement, rtrim(left(upper(district), 19), ' ') AS district,
       rtrim(left(upper(city), 19), ' ') AS city,
       left(dialled, 2) || '  ' || CASE WHEN length(dialled) = 11 THEN dialled[3:11] ELSE dialled[3:10] END AS phone
FROM (SELECT *, rtrim(regexp_replace(phone, '[()]', '', 'g'), ' ') AS dialled FROM signups)
WHERE is_pending IS NOT FALSE
