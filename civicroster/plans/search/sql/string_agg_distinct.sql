SELECT place_id, string_agg(technology, ', ' ORDER BY technology) AS technologies
FROM technology_uses GROUP BY place_id
