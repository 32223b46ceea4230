-- Each saved search with the rows of both contact feeds that meet all its criteria.
SELECT search_id, feed, contact_id, place_id, updated_at
FROM contact_versions
JOIN populations USING (place_id)
LEFT JOIN (SELECT place_id, list(technology) AS stack FROM technology_uses GROUP BY ALL) USING (place_id)
JOIN saved_searches
  ON (title_keyword IS NULL OR contains(lower(title), lower(title_keyword)))
  AND (email_keyword IS NULL OR contains(emails, lower(email_keyword)))
  AND (technology IS NULL OR list_contains(stack, technology))
  AND (population_above IS NULL OR population > population_above)
WHERE contact_id IS NOT NULL
