WITH cells AS (
  SELECT table_name, column_name, raw_value, count(*) AS n,
    CASE WHEN trim(coalesce(raw_value, ''), ' ') = '' THEN 'blank'
      WHEN count(cleaned_value) > 0 THEN 'converted' ELSE 'lost' END AS outcome
  FROM (
    SELECT COLUMNS(*)::VARCHAR FROM coerce_float
    UNION ALL SELECT COLUMNS(*)::VARCHAR FROM coerce_int
    UNION ALL SELECT COLUMNS(*)::VARCHAR FROM coerce_timestamp
  )
  GROUP BY table_name, column_name, raw_value
)
SELECT table_name, column_name,
  sum(if(outcome = 'blank', n, 0))::BIGINT AS blank_values,
  sum(if(outcome = 'converted', n, 0))::BIGINT AS converted,
  sum(if(outcome = 'lost', n, 0))::BIGINT AS lost,
  first(raw_value ORDER BY n DESC, raw_value) FILTER (outcome = 'lost') AS commonest_lost
FROM cells GROUP BY table_name, column_name
