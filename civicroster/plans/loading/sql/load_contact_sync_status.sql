SELECT * FROM clean_contact_sync_status
