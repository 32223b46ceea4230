SELECT * FROM customer_mappings WHERE customer_id IS NULL OR external_crm_id IS NULL
