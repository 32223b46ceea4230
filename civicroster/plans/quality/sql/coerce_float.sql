SELECT * FROM number_cells WHERE column_name <> 'sum_lev'
