SELECT kind, code, version, (SELECT count(*) FROM code_lists v WHERE v.kind = c.kind AND v.code = c.code) AS versions,
       rtrim(name, ' ') AS label,
       kind = 'SELLER' AND EXISTS (FROM latest s WHERE s.kind = 'SELLER' AND s.parent_code = c.code) AS is_supervisor
FROM latest c
WHERE kind NOT IN ('BALANCE', 'STATISTIC', 'LABEL_RANGE')
