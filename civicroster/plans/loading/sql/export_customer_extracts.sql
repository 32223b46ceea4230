SELECT customer_id, count(*) AS extract_rows, count(DISTINCT place_id) AS entities,
  count(DISTINCT external_crm_id) AS crm_accounts,
  count(*) - count(technologies) AS rows_without_technologies
FROM mapped_entities GROUP BY customer_id
