SELECT DISTINCT partner_id, item.state, access_expires_at
FROM (SELECT *, unnest(access_states) AS item FROM partners WHERE access_level = 3 AND access_expires_at IS NOT NULL)
WHERE item.ended_at IS NULL AND item.state <> 6
