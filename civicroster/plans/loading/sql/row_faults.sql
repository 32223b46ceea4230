-- Every cleaned row with a flag for each constraint that it breaks.
SELECT table_name, record_id, place_id,
  record_id IS NULL AS null_key,
  1 < count(*) OVER (
    PARTITION BY table_name, record_id, if(table_name = 'contact_sync_status', customer_id, NULL)
  ) AS repeated_key,
  coalesce(
    length(rtrim(state_abbr, ' ')) > 2 OR length(rtrim(synced_status, ' ')) > 50 OR 255 < list_max([
      length(rtrim(text, ' ')) FOR text IN [
        place_id, url, display_name, parent_id, address, name, type, customer_id, external_crm_id,
        account_owner, contact_id, first_name, last_name, emails, phone, title, department]]),
    false) AS is_too_long,
  place_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM places p WHERE p.place_id = c.place_id)
    AS unknown_place
FROM cleaned_rows c
