SELECT contact_id, coalesce(instant, javascript) AS created_at,
  CASE WHEN trim(coalesce(delivered, ''), ' ') = '' THEN 'blank' WHEN instant IS NOT NULL THEN 'iso'
    WHEN javascript IS NOT NULL THEN 'javascript' ELSE 'unreadable' END AS date_form
FROM (
  SELECT contact_id, created_at AS delivered, try_strptime(
    regexp_extract(created_at,
      '^ *[A-Za-z]{3} ([A-Z][a-z]{2} \d\d \d{4} \d\d:\d\d:\d\d GMT[+-]\d{4})( \(.*\))? *$', 1),
    '%b %d %Y %H:%M:%S GMT%z') AT TIME ZONE 'UTC' AS javascript
  FROM filter_reachable_contacts
)
LEFT JOIN iso_times ON text = delivered
