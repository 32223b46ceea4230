-- Every entity with itself and each entity above it, one parent at a time until one repeats.
WITH RECURSIVE walk AS (
  SELECT place_id, place_id AS above, parent_id AS next, [place_id] AS visited FROM parent_links
  UNION ALL
  SELECT w.place_id, l.place_id, l.parent_id, list_append(visited, l.place_id)
  FROM walk w JOIN parent_links l ON l.place_id = w.next WHERE NOT list_contains(visited, l.place_id)
)
SELECT place_id, above, next, (len(visited) - 1)::INT AS hops FROM walk
