SELECT place_id, state_abbr, lat, long, pop_estimate_2022, place_fips,
  TRY_CAST(trunc(sum_lev) AS INT) AS sum_lev, url, lsadc, display_name, parent_id, address,
  updated_at AS created_at, updated_at
FROM place_versions WHERE feed = 'places'
