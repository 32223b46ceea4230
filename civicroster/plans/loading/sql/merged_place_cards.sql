-- What searches show of the places once each one's latest update has replaced its loaded rows.
SELECT place_id, display_name AS entity_name, state_abbr, pop_estimate_2022 AS population
FROM place_versions WHERE feed = 'places' OR place_id IS NOT NULL
QUALIFY bool_and(feed = 'places') OVER (PARTITION BY place_id) OR 1 = row_number() OVER (
  PARTITION BY place_id
  ORDER BY feed = 'updates' DESC, updated_at DESC, display_name DESC, pop_estimate_2022 DESC,
    state_abbr DESC)
