SELECT place_id, max(pop_estimate_2022) AS population
FROM clean_places WHERE place_id IS NOT NULL GROUP BY place_id
