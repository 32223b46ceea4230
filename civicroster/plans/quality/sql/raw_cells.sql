-- Every cell of the five raw feeds as text.
SELECT * FROM (SELECT 'places' AS table_name, place_id AS record_id, * FROM places)
  UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, record_id))))
UNION ALL
SELECT * FROM (SELECT 'techstacks' AS t, tech_id::VARCHAR AS id, COLUMNS(*)::VARCHAR FROM techstacks)
  UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (t, id))))
UNION ALL
SELECT * FROM (
  SELECT 'customer_mappings' AS t, mapping_id::VARCHAR AS id, COLUMNS(*)::VARCHAR FROM customer_mappings
) UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (t, id))))
UNION ALL
SELECT * FROM (SELECT 'contacts' AS t, contact_id AS id, * FROM contacts)
  UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (t, id))))
UNION ALL
SELECT * FROM (SELECT 'contact_sync_status' AS t, contact_id AS id, * FROM contact_sync_status)
  UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (t, id))))
