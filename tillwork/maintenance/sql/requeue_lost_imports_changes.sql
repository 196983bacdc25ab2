-- What the job does to the tables, given its expected rows as the table "result".
UPDATE signups SET is_pending = true WHERE subscription_id IN (SELECT subscription_id FROM result WHERE requeued)
