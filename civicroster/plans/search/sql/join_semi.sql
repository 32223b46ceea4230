SELECT * FROM clean_places WHERE place_id IN (SELECT place_id FROM filter_keyword)
