SELECT * FROM customer_mappings WHERE customer_id <> '' AND external_crm_id <> ''
