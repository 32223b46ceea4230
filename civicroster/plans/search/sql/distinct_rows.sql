SELECT DISTINCT * FROM clean_places
