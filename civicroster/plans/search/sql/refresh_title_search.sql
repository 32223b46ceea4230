SELECT *,
  CASE WHEN matches_before = 0 THEN 'entered' WHEN matches_after = 0 THEN 'left' ELSE 'stayed' END
    AS movement
FROM (
  SELECT place_id, count(DISTINCT contact_id) FILTER (feed = 'contacts') AS matches_before,
    count(DISTINCT contact_id) FILTER (holds) AS matches_after
  FROM (
    SELECT *,
      1 = rank() OVER (PARTITION BY contact_id ORDER BY feed = 'updates' DESC, updated_at DESC) AS holds
    FROM contact_versions
  )
  WHERE contains(lower(title), 'finance') AND place_id IN (SELECT place_id FROM places)
  GROUP BY place_id
)
WHERE matches_before <> matches_after
