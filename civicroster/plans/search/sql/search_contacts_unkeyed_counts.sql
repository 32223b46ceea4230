WITH people AS (
  SELECT place_id FROM contacts WHERE place_id IS NOT NULL AND contains(lower(emails), 'bob')
)
SELECT place_id, pair_rows, pair_rows * (SELECT count(*) FROM people) AS printed_rows,
  pair_rows * (SELECT count(*) FROM people WHERE people.place_id = pairs.place_id) AS intended_rows
FROM (
  SELECT place_id, count(*) AS pair_rows
  FROM filter_population JOIN filter_exact USING (place_id) GROUP BY place_id
) pairs
