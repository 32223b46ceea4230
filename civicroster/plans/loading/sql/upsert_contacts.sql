SELECT * EXCLUDE (feed) REPLACE (CASE WHEN feed = 'updates' THEN updated_at END AS updated_at),
  CASE WHEN feed = 'contacts' THEN 'kept'
    WHEN bool_or(feed = 'contacts') OVER (PARTITION BY contact_id) THEN 'updated'
    ELSE 'inserted' END AS origin
FROM contact_versions WHERE contact_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
  PARTITION BY contact_id
  ORDER BY feed = 'updates' DESC, updated_at DESC, place_id DESC, first_name DESC, last_name DESC,
    emails DESC, phone DESC, url DESC, title DESC, department DESC, created_at DESC)
