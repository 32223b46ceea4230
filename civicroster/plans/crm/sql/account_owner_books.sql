WITH owned AS (
  SELECT DISTINCT customer_id, account_owner, place_id, population
  FROM clean_customer_mappings JOIN populations USING (place_id)
)
SELECT *, (
  SELECT count(DISTINCT contact_id) FROM owned o JOIN clean_contacts USING (place_id)
  WHERE o.customer_id = book.customer_id AND o.account_owner IS NOT DISTINCT FROM book.account_owner
) AS contacts
FROM (
  SELECT customer_id, account_owner, count(*) AS entities, sum(population) AS population
  FROM owned GROUP BY customer_id, account_owner
) book
