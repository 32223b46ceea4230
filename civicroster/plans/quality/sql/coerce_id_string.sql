SELECT *, raw_value AS cleaned_value FROM raw_cells
WHERE table_name = 'contact_sync_status' AND column_name IN ('contact_id', 'customer_id')
