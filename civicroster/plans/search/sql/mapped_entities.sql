SELECT customer_id, e.*, external_crm_id, account_owner,
  string_agg(DISTINCT t.name, ', ' ORDER BY t.name) AS technologies
FROM entity_cards e
JOIN clean_customer_mappings USING (place_id) LEFT JOIN clean_techstacks t USING (place_id)
GROUP BY ALL
