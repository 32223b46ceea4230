SELECT contact_id, customer_id,
  CASE WHEN contact_id IN (SELECT contact_id FROM clean_contacts) THEN 'unmapped_entity'
    WHEN contact_id IN (SELECT contact_id FROM contacts) THEN 'dropped_contact'
    ELSE 'unknown_contact' END AS problem,
  sync_rows
FROM (SELECT contact_id, customer_id, count(*) AS sync_rows FROM filter_keyed_sync GROUP BY ALL)
ANTI JOIN due_syncs USING (contact_id, customer_id)
