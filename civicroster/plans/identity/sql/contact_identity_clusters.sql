WITH RECURSIVE people AS (
  SELECT contact_id, emails, phone,
    lower(trim(first_name, ' ')) AS given, lower(trim(last_name, ' ')) AS family
  FROM clean_contacts WHERE contact_id IS NOT NULL
), links AS (
  SELECT a.contact_id AS one, b.contact_id AS other FROM people a JOIN people b USING (emails, given)
  WHERE contains(emails, '@') AND given <> ''
  UNION
  SELECT a.contact_id, b.contact_id FROM people a JOIN people b USING (phone, family)
  WHERE length(phone) >= 7 AND family <> ''
), reached AS (
  SELECT contact_id, contact_id AS member FROM people
  UNION
  SELECT contact_id, other FROM reached JOIN links ON one = member
)
SELECT contact_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY contact_id
