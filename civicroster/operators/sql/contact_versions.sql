-- The reachable rows of both contact feeds, cleaned.
SELECT feed, contact_id, place_id,
  coalesce(first_name, '') AS first_name,
  coalesce(last_name, '') AS last_name,
  lower(trim(raw.emails, ' ')) AS emails,
  regexp_replace(raw.phone, '[^0-9+]', '', 'g') AS phone,
  trim(url, ' ') AS url,
  coalesce(title, '') AS title,
  coalesce(department, '') AS department,
  instant AS created_at,
  updated_at
FROM (
  SELECT 'contacts' AS feed, *, TIMESTAMP '2024-06-01' AS updated_at FROM contacts
  UNION ALL BY NAME
  SELECT 'updates' AS feed, * REPLACE (updated_at AT TIME ZONE 'UTC' AS updated_at) FROM contact_updates
) raw
LEFT JOIN iso_times ON text = raw.created_at
WHERE trim(raw.emails, ' ') <> '' OR regexp_matches(raw.phone, '[0-9+]')
