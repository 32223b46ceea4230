SELECT search_id, contact_id, min(updated_at) AS first_matched_at
FROM saved_search_matches WHERE feed = 'updates' GROUP BY search_id, contact_id
