WITH named AS (
  SELECT place_id, lat, long, lower(trim(raw_name, ' ')) AS name, lower(trim(state_abbr, ' ')) AS state
  FROM located_places WHERE name <> '' AND state <> ''
)
SELECT a.place_id AS place_id_a, b.place_id AS place_id_b, min(2 * 6371 * asin(least(1, sqrt(
  sin(radians(b.lat - a.lat) / 2) ^ 2
  + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.long - a.long) / 2) ^ 2
)))) AS distance_km
FROM named a JOIN named b USING (name, state) WHERE a.place_id < b.place_id
GROUP BY place_id_a, place_id_b HAVING distance_km <= 2
