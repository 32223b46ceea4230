SELECT * FROM entity_cards LEFT JOIN string_agg_distinct USING (place_id)
