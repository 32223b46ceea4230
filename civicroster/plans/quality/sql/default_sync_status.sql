SELECT *, coalesce(raw_value, 'unknown') AS cleaned_value
FROM raw_cells WHERE column_name = 'synced_status'
