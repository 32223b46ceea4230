SELECT * EXCLUDE (customer_id) FROM mapped_entities WHERE customer_id = 'CustomerA'
