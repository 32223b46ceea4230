SELECT contact_id, customer_id, count(*) AS row_count, count(DISTINCT synced_status) AS statuses,
  min(last_synced_at) AS first_synced_at, max(last_synced_at) AS last_synced_at
FROM clean_contact_sync_status GROUP BY contact_id, customer_id HAVING count(*) > 1
