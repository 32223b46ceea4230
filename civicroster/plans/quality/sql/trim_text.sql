SELECT *, trim(raw_value, ' ') AS cleaned_value FROM raw_cells WHERE column_name IN ('url', 'name')
