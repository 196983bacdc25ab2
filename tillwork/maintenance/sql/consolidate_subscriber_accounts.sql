WITH members AS (
    SELECT *, CASE WHEN regexp_matches(tax_id, '[0-9]')
                   THEN min(partner_id) OVER (PARTITION BY regexp_replace(tax_id, '[^0-9]', '', 'g'))
                   ELSE partner_id END AS survivor_id
    FROM partners
),
access AS (
    SELECT survivor_id, access_level, access_expires_at FROM members
    QUALIFY row_number() OVER (PARTITION BY survivor_id ORDER BY access_level IS NULL, partner_id) = 1
)
SELECT survivor_id AS partner_id, count(*) AS members, a.access_level, a.access_expires_at,
       coalesce(sum(len(access_states)), 0)::BIGINT AS states, coalesce(sum(len(access_payments)), 0)::BIGINT AS payments,
       coalesce(sum(list_sum([p.amount FOR p IN access_payments IF p.paid_at IS NOT NULL])), 0) AS paid
FROM members JOIN access a USING (survivor_id)
GROUP BY ALL
