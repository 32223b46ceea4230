SELECT raw_cells.*, instant AS cleaned_value
FROM raw_cells LEFT JOIN iso_times ON text = raw_value
WHERE column_name IN ('created_at', 'last_synced_at')
