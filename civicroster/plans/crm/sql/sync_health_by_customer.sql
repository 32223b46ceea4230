SELECT customer_id, count(*) AS contacts,
  count(*) FILTER (status = 'synced') AS synced,
  count(*) FILTER (starts_with(status, 'failed')) AS failed,
  count(*) FILTER (status = 'synced' AND coalesce(last_synced_at < TIMESTAMP '2024-05-01', true))
    AS stale,
  synced / count(*) AS synced_share,
  max(last_synced_at) AS last_synced_at
FROM (SELECT *, lower(trim(synced_status, ' ')) AS status FROM current_sync_status)
GROUP BY customer_id
