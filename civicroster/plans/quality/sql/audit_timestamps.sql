SELECT 'places' AS table_name, place_id AS record_id, created_at, updated_at FROM clean_places
UNION ALL
SELECT 'techstacks', tech_id::VARCHAR, TIMESTAMP '2024-06-01', NULL FROM techstacks
UNION ALL
SELECT 'customer_mappings', mapping_id::VARCHAR, TIMESTAMP '2024-06-01', NULL FROM customer_mappings
UNION ALL
SELECT 'contacts', contact_id, instant, TIMESTAMP '2024-06-01'
FROM contacts LEFT JOIN iso_times ON text = created_at
