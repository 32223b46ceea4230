SELECT file_path, rule_kind, rule_columns,
  list_has_all(names, string_split(rule_columns, ',')) AS applied
FROM csv_feed_headers
JOIN (
  SELECT table_name, rule_kind, unnest(string_split(rules, ' ')) AS rule_columns
  FROM (VALUES
    ('places', 'value',
      'lat long pop_estimate_2022 place_fips sum_lev url lsadc display_name created_at updated_at'),
    ('techstacks', 'value', 'tech_id name created_at'),
    ('techstacks', 'filter', 'name'),
    ('customer_mappings', 'value', 'mapping_id created_at'),
    ('customer_mappings', 'filter', 'customer_id,external_crm_id'),
    ('contacts', 'value', 'first_name last_name emails phone url title department created_at updated_at'),
    ('contacts', 'filter', 'emails,phone'),
    ('contact_sync_status', 'value', 'synced_status last_synced_at'),
    ('contact_sync_status', 'filter', 'contact_id,customer_id')
  ) declared (table_name, rule_kind, rules)
) USING (table_name)
WHERE loadable
