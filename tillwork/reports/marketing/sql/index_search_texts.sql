SELECT field, count(*) AS records, count(DISTINCT texts) AS entries
FROM (SELECT 'name' AS field, [upper(name)] AS texts FROM partners WHERE name IS NOT NULL
      UNION ALL SELECT 'tax_id', [upper(tax_id)] FROM partners WHERE tax_id IS NOT NULL
      UNION ALL SELECT 'phone', [upper(number) FOR number IN [phone, phone2] IF number IS NOT NULL] FROM partners
                WHERE coalesce(phone, phone2) IS NOT NULL
      UNION ALL SELECT 'bank_reference', [upper(bank_reference)] FROM instalments WHERE bank_reference IS NOT NULL)
GROUP BY field
