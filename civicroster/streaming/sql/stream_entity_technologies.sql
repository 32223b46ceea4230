SELECT place_id, string_agg(technology, ', ' ORDER BY technology) AS technologies,
  count(*)::INT AS technology_count
FROM technology_uses GROUP BY place_id
