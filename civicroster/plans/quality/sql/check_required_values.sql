SELECT table_name, column_name, record_id FROM raw_cells
WHERE column_name IN ('name', 'customer_id', 'external_crm_id') AND raw_value IS NULL
