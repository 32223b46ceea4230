-- Every non-blank line with its unquoted fields and its file's header.
SELECT *,
  line_no = min(line_no) OVER file AS is_header,
  first_value(fields) OVER file AS names
FROM (
  SELECT *, regexp_extract(file_path, '([^/]*)\.csv$', 1) AS table_name,
    [
      CASE WHEN field LIKE '"%"' THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g') ELSE field END
      FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
    ] AS fields
  FROM feed_lines WHERE regexp_matches(line_text, '[^\x00-\x20]')
)
WINDOW file AS (PARTITION BY file_path ORDER BY line_no)
