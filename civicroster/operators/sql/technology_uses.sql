SELECT DISTINCT place_id, name AS technology FROM clean_techstacks WHERE place_id IS NOT NULL
