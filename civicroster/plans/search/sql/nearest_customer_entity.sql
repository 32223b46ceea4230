WITH located AS (
  SELECT place_id, lat, long, EXISTS (
    SELECT 1 FROM clean_customer_mappings m WHERE customer_id = 'CustomerA' AND m.place_id = p.place_id
  ) AS mapped
  FROM located_places p QUALIFY 1 = row_number() OVER (PARTITION BY place_id ORDER BY lat, long)
), distances AS (
  SELECT a.place_id, b.place_id AS nearest_place_id, 2 * 6371 * asin(least(1, sqrt(
    sin(radians(b.lat - a.lat) / 2) ^ 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.long - a.long) / 2) ^ 2
  ))) AS distance_km
  FROM located a JOIN located b ON b.lat BETWEEN a.lat - 0.5 AND a.lat + 0.5
  WHERE b.mapped AND NOT a.mapped AND distance_km <= 50
)
SELECT place_id, nearest_place_id, distance_km
FROM located LEFT JOIN distances USING (place_id) WHERE NOT mapped
QUALIFY 1 = row_number() OVER (PARTITION BY place_id ORDER BY round(distance_km, 6), nearest_place_id)
