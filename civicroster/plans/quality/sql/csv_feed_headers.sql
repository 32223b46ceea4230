-- Every file that is named after a table, with its header and that table's columns.
SELECT f.file_path, t.table_name, coalesce(h.names, []) AS names, target,
  list_has_all(target, coalesce(h.names, []))
    AND coalesce(len(list_distinct(h.names)) = len(h.names), true) AS loadable
FROM (SELECT DISTINCT file_path FROM feed_lines) f
JOIN (VALUES
  ('places', ['place_id', 'state_abbr', 'lat', 'long', 'pop_estimate_2022', 'place_fips', 'sum_lev',
    'url', 'lsadc', 'display_name', 'parent_id', 'address', 'created_at', 'updated_at']),
  ('techstacks', ['tech_id', 'name', 'place_id', 'type', 'created_at']),
  ('customer_mappings',
    ['mapping_id', 'customer_id', 'external_crm_id', 'place_id', 'account_owner', 'created_at']),
  ('contacts', ['contact_id', 'place_id', 'first_name', 'last_name', 'emails', 'phone', 'url',
    'title', 'department', 'created_at', 'updated_at']),
  ('contact_sync_status', ['contact_id', 'customer_id', 'synced_status', 'last_synced_at'])
) t (table_name, target) ON t.table_name = regexp_extract(f.file_path, '([^/]*)\.csv$', 1)
LEFT JOIN csv_lines h ON h.file_path = f.file_path AND h.is_header
