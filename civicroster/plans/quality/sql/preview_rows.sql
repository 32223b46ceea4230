SELECT * FROM clean_contacts ORDER BY ALL NULLS LAST LIMIT 5
