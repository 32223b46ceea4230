SELECT * FROM clean_contact_sync_status
QUALIFY count(*) OVER (PARTITION BY contact_id, customer_id) > 1
