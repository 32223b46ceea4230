SELECT * FROM entity_cards ORDER BY entity_name
