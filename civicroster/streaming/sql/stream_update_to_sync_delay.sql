SELECT u.contact_id, u.updated_at, min(last_synced_at) AS first_synced_at,
  count(DISTINCT customer_id) AS customers
FROM contact_versions u
LEFT JOIN clean_contact_sync_status s ON s.contact_id = u.contact_id AND synced_status = 'synced'
  AND last_synced_at BETWEEN u.updated_at AND u.updated_at + INTERVAL 168 HOUR
WHERE feed = 'updates' AND u.contact_id IS NOT NULL AND u.updated_at IS NOT NULL
GROUP BY u.contact_id, u.updated_at
