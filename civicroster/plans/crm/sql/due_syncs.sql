-- The contacts at each customer's mapped entities.
SELECT DISTINCT customer_id, contact_id
FROM clean_contacts JOIN clean_customer_mappings USING (place_id) WHERE contact_id IS NOT NULL
