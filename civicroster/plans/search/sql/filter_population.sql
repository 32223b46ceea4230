SELECT * FROM entity_cards WHERE population > 10000
