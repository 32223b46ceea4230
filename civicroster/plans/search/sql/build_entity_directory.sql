SELECT e.*,
  (SELECT count(DISTINCT contact_id) FROM clean_contacts c WHERE c.place_id = e.place_id) AS contacts,
  (SELECT technologies FROM string_agg_distinct t WHERE t.place_id = e.place_id) AS technologies,
  (
    SELECT string_agg(DISTINCT customer_id, ', ' ORDER BY customer_id)
    FROM clean_customer_mappings m WHERE m.place_id = e.place_id
  ) AS customers
FROM entity_cards e WHERE place_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
  PARTITION BY place_id ORDER BY population DESC, entity_name DESC, state_abbr DESC)
