SELECT place_id, display_name AS entity_name, state_abbr, pop_estimate_2022 AS population
FROM clean_places
