SELECT contact_id, customer_id, coalesce(synced_status, 'unknown') AS synced_status,
  instant AS last_synced_at
FROM filter_keyed_sync raw LEFT JOIN iso_times ON text = raw.last_synced_at
