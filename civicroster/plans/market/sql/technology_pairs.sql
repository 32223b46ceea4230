WITH counted AS (SELECT *, count(*) OVER (PARTITION BY technology) AS entities FROM technology_uses)
SELECT *,
  entities_both * (SELECT count(DISTINCT place_id) FROM counted) / (entities_a * entities_b) AS lift
FROM (
  SELECT a.technology AS technology_a, b.technology AS technology_b,
    a.entities AS entities_a, b.entities AS entities_b, count(*) AS entities_both
  FROM counted a JOIN counted b ON a.place_id = b.place_id AND a.technology < b.technology
  GROUP BY ALL
)
WHERE entities_both >= 2
