SELECT customer_id, count(DISTINCT emails) AS emails
FROM clean_contacts JOIN clean_customer_mappings USING (place_id)
WHERE emails <> '' GROUP BY customer_id
