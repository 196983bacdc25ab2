WITH RECURSIVE marks AS (
    SELECT partner_id, 'tax ' || nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') AS mark FROM partners
    UNION ALL
    SELECT partner_id, 'name ' || nullif(upper(rtrim(name, ' ')), '') FROM partners
),
spokes AS (SELECT partner_id, min(partner_id) OVER (PARTITION BY mark) AS hub FROM marks WHERE mark IS NOT NULL),
links(here, there) AS (SELECT partner_id, hub FROM spokes UNION SELECT hub, partner_id FROM spokes),
reached(origin, partner_id) AS (
    SELECT hub, hub FROM spokes
    UNION
    SELECT origin, there FROM reached JOIN links ON here = partner_id WHERE there > origin
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT partner_id, min(origin) AS group_id FROM reached GROUP BY partner_id)
QUALIFY group_size > 1
