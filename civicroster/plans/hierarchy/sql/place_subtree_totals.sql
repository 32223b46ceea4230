SELECT above AS place_id, family_size, coalesce(contacts, 0) AS contacts,
  coalesce(technology_count, 0) AS technology_count
FROM (SELECT above, count(*) AS family_size FROM ancestors GROUP BY above)
LEFT JOIN (
  SELECT above, count(contact_id) AS contacts
  FROM ancestors JOIN (SELECT DISTINCT place_id, contact_id FROM clean_contacts) USING (place_id)
  GROUP BY above
) USING (above)
LEFT JOIN (
  SELECT above, count(DISTINCT technology) AS technology_count
  FROM ancestors JOIN technology_uses USING (place_id) GROUP BY above
) USING (above)
