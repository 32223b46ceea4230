-- The rows of all five cleaned tables side by side; a column that a table lacks is null.
SELECT 'places' AS table_name, place_id AS record_id, * FROM clean_places
UNION ALL BY NAME
SELECT 'techstacks' AS table_name, tech_id::VARCHAR AS record_id, * FROM clean_techstacks
UNION ALL BY NAME
SELECT 'customer_mappings' AS table_name, mapping_id::VARCHAR AS record_id, *
FROM clean_customer_mappings
UNION ALL BY NAME
SELECT 'contacts' AS table_name, contact_id AS record_id, * FROM clean_contacts
UNION ALL BY NAME
SELECT 'contact_sync_status' AS table_name, contact_id AS record_id, * FROM clean_contact_sync_status
