SELECT facet, facet_value, count(DISTINCT place_id) AS entities
FROM (
  SELECT place_id, 'state' AS facet, state_abbr AS facet_value FROM places
  UNION ALL
  SELECT place_id, 'technology', technology FROM populations LEFT JOIN technology_uses USING (place_id)
  UNION ALL
  SELECT place_id, 'size', CASE population > 10000 WHEN true THEN 'large' WHEN false THEN 'small' END
  FROM populations
)
WHERE place_id IN (SELECT place_id FROM filter_keyword)
GROUP BY facet, facet_value
