SELECT table_name, column_name, record_id, length(rtrim(text, ' '))::INT AS text_length,
  CASE column_name WHEN 'state_abbr' THEN 2 WHEN 'synced_status' THEN 50 ELSE 255 END AS max_length
FROM cleaned_rows UNPIVOT (text FOR column_name IN (
  place_id, state_abbr, url, display_name, parent_id, address, name, type, customer_id,
  external_crm_id, account_owner, contact_id, first_name, last_name, emails, phone, title,
  department, synced_status))
WHERE text_length > max_length
