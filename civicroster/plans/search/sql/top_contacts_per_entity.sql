SELECT place_id,
  (row_number() OVER (PARTITION BY place_id ORDER BY created_at DESC, contact_id))::INT AS pick_no,
  contact_id, created_at, count(*) OVER (PARTITION BY place_id) AS candidates
FROM (
  SELECT place_id, contact_id, max(created_at) AS created_at FROM filter_keyword
  WHERE contact_id IS NOT NULL AND place_id IN (SELECT place_id FROM places)
  GROUP BY place_id, contact_id
)
QUALIFY pick_no <= 3
