SELECT contact_id, first_name, last_name, emails, phone, title, entity_name, population
FROM clean_contacts JOIN filter_population USING (place_id) JOIN filter_exact USING (place_id)
WHERE contains(emails, 'bob')
