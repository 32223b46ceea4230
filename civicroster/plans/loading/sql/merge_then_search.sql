WITH listed AS (
  SELECT e.*, string_agg(DISTINCT t.name, ', ' ORDER BY t.name) AS technologies
  FROM merged_place_cards e LEFT JOIN clean_techstacks t USING (place_id) GROUP BY ALL
)
SELECT 'search_entities_by_title' AS search_name, * FROM listed
WHERE place_id IN (SELECT place_id FROM upsert_contacts WHERE contains(lower(title), 'finance'))
UNION ALL BY NAME
SELECT 'search_contacts' AS search_name, contact_id, first_name, last_name, emails, phone, title,
  entity_name, population
FROM upsert_contacts JOIN merged_place_cards USING (place_id) JOIN clean_techstacks USING (place_id)
WHERE contains(emails, 'bob') AND name = 'Accela' AND population > 10000
UNION ALL BY NAME
SELECT DISTINCT 'search_customer_entities' AS search_name, listed.*, external_crm_id, account_owner
FROM listed JOIN clean_customer_mappings USING (place_id) WHERE customer_id = 'CustomerA'
