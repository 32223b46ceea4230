SELECT place_id,
  min(parent_id) FILTER (parent_id <> place_id AND parent_id IN (SELECT place_id FROM places))
    AS parent_id
FROM places WHERE place_id IS NOT NULL GROUP BY place_id
