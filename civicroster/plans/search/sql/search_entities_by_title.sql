SELECT e.*, string_agg(DISTINCT t.name, ', ' ORDER BY t.name) AS technologies
FROM entity_cards e LEFT JOIN clean_techstacks t USING (place_id)
WHERE place_id IN (SELECT place_id FROM filter_keyword)
GROUP BY ALL ORDER BY entity_name
