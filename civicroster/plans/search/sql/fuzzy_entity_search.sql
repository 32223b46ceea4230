-- DuckDB counts edits in bytes. The search text is ASCII, so any other character may become '?'.
SELECT (row_number() OVER (ORDER BY edits, place_id))::INT AS result_no, *
FROM (
  SELECT place_id, display_name AS entity_name, levenshtein(
    regexp_replace(lower(trim(display_name, ' ')), '[^\x00-\x7f]', '?', 'g'), 'city of brandelfort'
  )::INT AS edits
  FROM places WHERE place_id IS NOT NULL AND trim(display_name, ' ') <> ''
  QUALIFY 1 = row_number() OVER (PARTITION BY place_id ORDER BY edits, display_name)
)
QUALIFY result_no <= 20
