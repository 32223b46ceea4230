-- DuckDB counts edits in bytes, so one edit is stated by deleting a character from one name or both.
WITH people AS (
  SELECT DISTINCT place_id, contact_id, lower(trim(first_name, ' ')) AS given,
    lower(trim(last_name, ' ')) AS family,
    [left(family, i - 1) || substr(family, i + 1) FOR i IN generate_series(1, length(family))] AS cuts
  FROM clean_contacts WHERE given <> '' AND family <> ''
)
SELECT place_id, a.contact_id AS contact_id_a, b.contact_id AS contact_id_b,
  min((a.family <> b.family)::INT) AS edits
FROM people a JOIN people b USING (place_id, given)
WHERE a.contact_id < b.contact_id AND (
  a.family IN b.cuts OR b.family IN a.cuts
  OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.cuts, b.cuts)]))
GROUP BY ALL
