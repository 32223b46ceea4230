SELECT * FROM clean_contacts c
WHERE place_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM places p WHERE p.place_id = c.place_id)
