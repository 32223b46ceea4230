SELECT customer_id, synced_status, count(*) AS contacts FROM current_sync_status GROUP BY ALL
