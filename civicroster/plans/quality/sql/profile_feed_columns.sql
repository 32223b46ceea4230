SELECT table_name, column_name, count(*) AS row_count,
  count(*) FILTER (raw_value IS NULL) AS null_values,
  count(*) FILTER (raw_value = '') AS empty_values,
  count(*) FILTER (regexp_full_match(raw_value, ' +')) AS space_values,
  count(DISTINCT raw_value) AS distinct_values,
  max(length(raw_value))::INT AS longest
FROM raw_cells GROUP BY table_name, column_name
