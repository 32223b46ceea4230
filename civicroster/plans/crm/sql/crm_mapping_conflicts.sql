SELECT *, count(*) OVER (PARTITION BY customer_id, external_crm_id) AS places_of_account,
  count(*) OVER (PARTITION BY customer_id, place_id) AS accounts_of_place
FROM (
  SELECT DISTINCT customer_id, external_crm_id, place_id
  FROM clean_customer_mappings WHERE place_id IS NOT NULL
)
QUALIFY places_of_account > 1 OR accounts_of_place > 1
