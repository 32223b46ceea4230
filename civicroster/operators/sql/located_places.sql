SELECT * FROM place_versions
WHERE feed = 'places' AND place_id IS NOT NULL
  AND abs(lat) <= 90 AND abs(long) <= 180 AND (lat, long) <> (0, 0)
