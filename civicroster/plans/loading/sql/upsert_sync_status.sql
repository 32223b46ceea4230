SELECT * FROM current_sync_status
