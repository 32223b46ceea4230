SELECT contact_id, address,
  len(halves) = 2 AND halves[1] <> '' AND NOT regexp_matches(address, '[ \t\n\r\x{a0}]')
    AND contains(halves[2], '.') AND NOT list_contains(string_split(halves[2], '.'), '') AS well_formed,
  CASE WHEN well_formed THEN halves[2] END AS domain
FROM (
  SELECT DISTINCT contact_id, lower(trim(piece, ' ')) AS address, string_split(address, '@') AS halves
  FROM (SELECT contact_id, unnest(regexp_split_to_array(emails, '[,;]')) AS piece FROM contacts)
)
WHERE contact_id IS NOT NULL AND address <> ''
