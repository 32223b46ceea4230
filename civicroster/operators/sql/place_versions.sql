-- The rows of both place feeds with their numbers read and their names defaulted.
SELECT feed, place_id, state_abbr,
  CASE WHEN regexp_full_match(
      COLUMNS('^(lat|long|pop_estimate_2022|place_fips|sum_lev|lsadc)$'),
      ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    THEN TRY_CAST(COLUMNS('^(lat|long|pop_estimate_2022|place_fips|sum_lev|lsadc)$') AS DOUBLE)
  END AS "\1",
  trim(url, ' ') AS url,
  display_name AS raw_name,
  CASE WHEN coalesce(display_name, '') = '' THEN 'Unknown Entity' ELSE display_name END AS display_name,
  parent_id, address, updated_at
FROM (
  SELECT 'places' AS feed, *, TIMESTAMP '2024-06-01' AS updated_at FROM places
  UNION ALL BY NAME
  SELECT 'updates' AS feed, * REPLACE (updated_at AT TIME ZONE 'UTC' AS updated_at) FROM place_updates
)
