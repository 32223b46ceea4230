WITH rewritten AS (
  SELECT 'places' AS table_name, count(*) AS rows_rewritten FROM places
  WHERE coalesce(display_name, '') = '' OR url <> trim(url, ' ')
  UNION ALL SELECT 'techstacks', count(*) FROM filter_named_technologies WHERE name <> trim(name, ' ')
  UNION ALL SELECT 'customer_mappings', 0
  UNION ALL SELECT 'contacts', count(*) FROM filter_reachable_contacts
  WHERE emails <> lower(trim(emails, ' ')) OR regexp_matches(phone, '[^0-9+]') OR url <> trim(url, ' ')
    OR (first_name || last_name || title || department) IS NULL
  UNION ALL SELECT 'contact_sync_status', count(*) FROM filter_keyed_sync WHERE synced_status IS NULL
)
SELECT table_name, b.row_count AS rows_before, b.row_count - a.row_count AS rows_removed,
  a.row_count AS rows_after, rows_rewritten
FROM row_count b JOIN load_summary a USING (table_name) JOIN rewritten USING (table_name)
