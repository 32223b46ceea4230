SELECT CASE grouping(state_abbr, sum_lev) WHEN 0 THEN 'level' WHEN 1 THEN 'state' ELSE 'all' END AS grain,
  state_abbr, sum_lev, count(DISTINCT place_id) AS entities,
  count(DISTINCT place_id) FILTER (has_contacts) AS with_contacts,
  count(DISTINCT place_id) FILTER (has_technologies) AS with_technologies,
  count(DISTINCT place_id) FILTER (has_mappings) AS with_mappings
FROM (
  SELECT *, place_id IN (SELECT place_id FROM clean_contacts) AS has_contacts,
    place_id IN (SELECT place_id FROM clean_techstacks) AS has_technologies,
    place_id IN (SELECT place_id FROM clean_customer_mappings) AS has_mappings
  FROM clean_places WHERE place_id IS NOT NULL
)
GROUP BY ROLLUP (state_abbr, sum_lev)
