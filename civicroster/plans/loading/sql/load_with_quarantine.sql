SELECT table_name, record_id,
  CASE WHEN null_key THEN 'null_key' WHEN repeated_key THEN 'repeated_key'
    WHEN is_too_long THEN 'too_long' WHEN unknown_place THEN 'unknown_place'
    WHEN place_id IN (
      SELECT place_id FROM row_faults WHERE table_name = 'places' AND (repeated_key OR is_too_long)
    ) THEN 'rejected_place'
  END AS reason
FROM row_faults WHERE reason IS NOT NULL
