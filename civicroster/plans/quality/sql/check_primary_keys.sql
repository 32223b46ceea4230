SELECT * FROM (
  SELECT 'places' AS table_name, place_id AS key_value, count(*) AS row_count,
    count(DISTINCT r) AS variants
  FROM places r GROUP BY place_id
  UNION ALL SELECT 'contacts', contact_id, count(*), count(DISTINCT r)
  FROM filter_reachable_contacts r GROUP BY contact_id
  UNION ALL SELECT 'techstacks', tech_id::VARCHAR, count(*), count(DISTINCT r)
  FROM filter_named_technologies r GROUP BY tech_id
  UNION ALL SELECT 'customer_mappings', mapping_id::VARCHAR, count(*), count(DISTINCT r)
  FROM filter_complete_mappings r GROUP BY mapping_id
)
WHERE row_count > 1 OR key_value IS NULL
