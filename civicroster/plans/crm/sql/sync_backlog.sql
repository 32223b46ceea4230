SELECT * FROM due_syncs LEFT JOIN current_sync_status USING (customer_id, contact_id)
WHERE synced_status IS DISTINCT FROM 'synced'
