SELECT *, lower(trim(raw_value, ' ')) AS cleaned_value FROM raw_cells WHERE column_name = 'emails'
