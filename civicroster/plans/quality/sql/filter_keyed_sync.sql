SELECT * FROM contact_sync_status WHERE contact_id IS NOT NULL AND customer_id IS NOT NULL
