SELECT * FROM clean_places QUALIFY place_id IS NULL OR count(*) OVER (PARTITION BY place_id) > 1
