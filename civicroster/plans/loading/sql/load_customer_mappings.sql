SELECT * FROM clean_customer_mappings
