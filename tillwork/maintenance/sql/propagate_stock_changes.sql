SELECT product_id, max(changed_at) AS touched_at, sync.available AS old_available, a.available
FROM products JOIN touches USING (product_id) JOIN availability a USING (product_id)
WHERE sync IS NOT NULL AND may_go_negative IS NOT TRUE AND changed_at IS NOT NULL
  AND (sync.modified_at IS NULL OR changed_at > sync.modified_at)
GROUP BY ALL
