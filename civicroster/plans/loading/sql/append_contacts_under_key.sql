SELECT contact_id, rows_offered,
  CASE WHEN contact_id IS NULL THEN 'null_key' WHEN stored > 0 THEN 'already_stored'
    WHEN rows_offered > 1 THEN 'repeated_key' ELSE 'inserted' END AS outcome,
  stored + (outcome = 'inserted')::INT AS rows_stored
FROM (
  SELECT contact_id, count(*) FILTER (feed = 'updates') AS rows_offered,
    count(*) FILTER (feed = 'contacts') AS stored
  FROM contact_versions GROUP BY contact_id
)
WHERE rows_offered > 0
