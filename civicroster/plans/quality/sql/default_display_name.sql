SELECT *, coalesce(nullif(raw_value, ''), 'Unknown Entity') AS cleaned_value
FROM raw_cells WHERE column_name = 'display_name'
