SELECT * EXCLUDE (feed) FROM contact_versions
WHERE feed = 'updates' AND contact_id IS NOT NULL
  AND (place_id IS NULL OR place_id IN (SELECT place_id FROM places))
QUALIFY 1 = row_number() OVER (
  PARTITION BY contact_id
  ORDER BY updated_at DESC, place_id DESC, first_name DESC, last_name DESC, emails DESC, phone DESC,
    url DESC, title DESC, department DESC, created_at DESC)
