SELECT state_abbr, technology, count(*) AS entities, count(*) / any_value(in_state) AS share,
  (rank() OVER (PARTITION BY state_abbr ORDER BY count(*) DESC))::INT AS state_rank
FROM (
  SELECT state_abbr, place_id, count(*) OVER (PARTITION BY state_abbr) AS in_state
  FROM places WHERE place_id IS NOT NULL GROUP BY state_abbr, place_id
)
JOIN technology_uses USING (place_id)
GROUP BY state_abbr, technology
