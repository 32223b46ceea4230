SELECT * FROM clean_places
