WITH covered AS (
  SELECT customer_id, place_id, count(*) OVER (PARTITION BY customer_id) AS entities
  FROM clean_customer_mappings WHERE place_id IS NOT NULL GROUP BY customer_id, place_id
)
SELECT *, shared_entities / (entities_a + entities_b - shared_entities) AS similarity
FROM (
  SELECT a.customer_id AS customer_a, b.customer_id AS customer_b,
    a.entities AS entities_a, b.entities AS entities_b, count(*) AS shared_entities
  FROM covered a JOIN covered b ON a.place_id = b.place_id AND a.customer_id < b.customer_id
  GROUP BY ALL
)
