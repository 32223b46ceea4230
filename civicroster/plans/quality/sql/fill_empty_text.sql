SELECT *, coalesce(raw_value, '') AS cleaned_value
FROM raw_cells WHERE column_name IN ('first_name', 'last_name', 'title', 'department')
