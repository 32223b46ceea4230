-- Every delivered time text that is a real ISO time, with its instant in UTC.
SELECT * FROM (
  SELECT text,
    TRY_CAST(part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00:00') AS TIMESTAMP)
      - to_hours(coalesce(TRY_CAST(part.sign || part.hours AS INT), 0))
      - to_minutes(coalesce(TRY_CAST(part.sign || part.minutes AS INT), 0)) AS instant
  FROM (
    SELECT text, regexp_extract(
      text,
      '^ *(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):([0-5]\d))?)? *$',
      ['day', 'clock', 'sign', 'hours', 'minutes']) AS part
    FROM (
      SELECT created_at AS text FROM contacts
      UNION SELECT created_at FROM contact_updates
      UNION SELECT last_synced_at FROM contact_sync_status
    )
  )
)
WHERE year(instant) > 0
