WITH observations AS (
  SELECT place_id, display_name AS entity_name, pop_estimate_2022 AS population, parent_id,
    CASE WHEN feed = 'updates' THEN updated_at END AS valid_from
  FROM place_versions WHERE place_id IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY 1 = row_number() OVER (
    PARTITION BY place_id, valid_from ORDER BY entity_name DESC, population DESC, parent_id DESC)
), openings AS (
  SELECT * FROM observations
  QUALIFY (entity_name, population, parent_id) IS DISTINCT FROM
    lag((entity_name, population, parent_id)) OVER (PARTITION BY place_id ORDER BY valid_from NULLS FIRST)
)
SELECT place_id, (row_number() OVER timeline)::INT AS version, entity_name, population, parent_id,
  valid_from, lead(valid_from) OVER timeline AS valid_to
FROM openings
WINDOW timeline AS (PARTITION BY place_id ORDER BY valid_from NULLS FIRST)
