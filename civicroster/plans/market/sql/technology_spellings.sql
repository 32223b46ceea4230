SELECT *, first_value(name) OVER (PARTITION BY match_key ORDER BY row_count DESC, name) AS usual_name
FROM (
  SELECT name, count(*) AS row_count, regexp_replace(lower(name), '[^\p{L}\p{Nd}]', '', 'g') AS match_key
  FROM clean_techstacks GROUP BY name
)
