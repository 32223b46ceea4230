SELECT table_name,
  (SELECT count(*) FROM cleaned_rows c WHERE c.table_name = r.table_name) AS row_count
FROM row_count r
