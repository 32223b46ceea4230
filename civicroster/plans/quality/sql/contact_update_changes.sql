SELECT contact_id, updated_at,
  CASE WHEN stored = 0 THEN 'new' WHEN changed <> '' THEN 'changed' ELSE 'unchanged' END AS change_kind,
  CASE WHEN change_kind = 'changed' THEN changed END AS changed_columns
FROM (
  SELECT u.contact_id, u.updated_at, count(c.contact_id) AS stored, concat_ws(',',
    if(bool_and(u.place_id IS DISTINCT FROM c.place_id), 'place_id', NULL),
    if(bool_and(u.first_name IS DISTINCT FROM c.first_name), 'first_name', NULL),
    if(bool_and(u.last_name IS DISTINCT FROM c.last_name), 'last_name', NULL),
    if(bool_and(u.emails IS DISTINCT FROM c.emails), 'emails', NULL),
    if(bool_and(u.phone IS DISTINCT FROM c.phone), 'phone', NULL),
    if(bool_and(u.url IS DISTINCT FROM c.url), 'url', NULL),
    if(bool_and(u.title IS DISTINCT FROM c.title), 'title', NULL),
    if(bool_and(u.department IS DISTINCT FROM c.department), 'department', NULL)) AS changed
  FROM (
    SELECT *, row_number() OVER () AS serial FROM contact_versions
    WHERE feed = 'updates' AND contact_id IS NOT NULL
  ) u
  LEFT JOIN clean_contacts c ON c.contact_id = u.contact_id
  GROUP BY u.serial, u.contact_id, u.updated_at
)
