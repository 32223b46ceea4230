SELECT *,
  CASE WHEN regexp_full_match(raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    THEN TRY_CAST(raw_value AS DOUBLE) END AS cleaned_value
FROM raw_cells
WHERE column_name IN ('lat', 'long', 'pop_estimate_2022', 'place_fips', 'lsadc', 'sum_lev')
