SELECT 'places' AS table_name, count(*) AS row_count FROM places
UNION ALL SELECT 'techstacks', count(*) FROM techstacks
UNION ALL SELECT 'customer_mappings', count(*) FROM customer_mappings
UNION ALL SELECT 'contacts', count(*) FROM contacts
UNION ALL SELECT 'contact_sync_status', count(*) FROM contact_sync_status
