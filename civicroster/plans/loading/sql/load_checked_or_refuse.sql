SELECT *, if(sum(bad_key + bad_reference + too_long) OVER () = 0, rows_cleaned, 0) AS rows_stored
FROM (
  SELECT table_name, count(null_key) AS rows_cleaned,
    count(*) FILTER (null_key OR repeated_key) AS bad_key,
    count(*) FILTER (unknown_place) AS bad_reference,
    count(*) FILTER (is_too_long) AS too_long
  FROM row_count LEFT JOIN row_faults USING (table_name) GROUP BY table_name
)
