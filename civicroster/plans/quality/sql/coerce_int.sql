SELECT * REPLACE (TRY_CAST(trunc(cleaned_value) AS INT) AS cleaned_value)
FROM number_cells WHERE column_name = 'sum_lev'
