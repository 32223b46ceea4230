SELECT * FROM clean_contact_sync_status
QUALIFY 1 = row_number() OVER (
  PARTITION BY contact_id, customer_id ORDER BY last_synced_at DESC NULLS LAST, synced_status DESC)
