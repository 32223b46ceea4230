SELECT place_id, contact_id, first_name, last_name, emails, phone, title,
  entity_name, state_abbr, population
FROM clean_contacts JOIN (SELECT DISTINCT * FROM entity_cards) USING (place_id)
