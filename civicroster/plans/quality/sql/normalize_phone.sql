SELECT *, regexp_replace(raw_value, '[^0-9+]', '', 'g') AS cleaned_value
FROM raw_cells WHERE column_name = 'phone'
