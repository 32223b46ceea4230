SELECT *, count(*) AS listings FROM entity_cards GROUP BY ALL
