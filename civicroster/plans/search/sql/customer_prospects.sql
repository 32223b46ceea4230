SELECT place_id, population, count(DISTINCT contact_id) AS finance_contacts,
  count(DISTINCT customer_id) AS other_customers
FROM populations
JOIN filter_keyword USING (place_id) LEFT JOIN clean_customer_mappings USING (place_id)
WHERE population > 10000 AND place_id IN (SELECT place_id FROM filter_exact)
GROUP BY place_id, population
HAVING finance_contacts > 0 AND count(*) FILTER (customer_id = 'CustomerA') = 0
