SELECT subscription_id, CASE WHEN lost THEN true ELSE is_pending END AS is_pending, lost AS requeued
FROM (SELECT *, is_pending IS FALSE AND NOT EXISTS (FROM live h WHERE h.subscription_id = s.subscription_id) AS lost
      FROM signups s)
