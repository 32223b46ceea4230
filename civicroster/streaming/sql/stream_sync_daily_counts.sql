SELECT customer_id, last_synced_at::DATE AS sync_day, count(*) AS reports,
  count(*) FILTER (starts_with(lower(trim(synced_status, ' ')), 'failed')) AS failures
FROM (SELECT DISTINCT * FROM clean_contact_sync_status WHERE last_synced_at IS NOT NULL)
GROUP BY customer_id, sync_day
