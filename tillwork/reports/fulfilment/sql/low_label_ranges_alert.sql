SELECT r.code AS range_code, r.parent_code AS mode_code, rtrim(m.name, ' ') AS mode_name, r.amount AS remaining
FROM latest r JOIN latest m ON m.kind = 'MODE' AND m.code = r.parent_code
WHERE r.kind = 'LABEL_RANGE' AND r.tag = 'S' AND r.amount < 1200
  AND NOT EXISTS (FROM latest n WHERE n.kind = 'LABEL_RANGE' AND n.parent_code = r.parent_code AND n.code > r.code)
