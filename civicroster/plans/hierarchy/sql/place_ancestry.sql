SELECT place_id, max(next) FILTER (hops = 0) AS parent_id,
  max(above) FILTER (next IS NULL) AS root_id, max(hops) FILTER (next IS NULL) AS depth,
  CASE WHEN depth = 0 THEN 'root' WHEN depth > 0 THEN 'nested'
    WHEN bool_or(next = place_id) THEN 'on_ring' ELSE 'below_ring' END AS standing
FROM ancestors GROUP BY place_id
