SELECT search_id, count(DISTINCT contact_id) AS contacts, count(DISTINCT place_id) AS entities
FROM saved_searches
LEFT JOIN (SELECT * FROM saved_search_matches WHERE feed = 'contacts') USING (search_id)
GROUP BY search_id
