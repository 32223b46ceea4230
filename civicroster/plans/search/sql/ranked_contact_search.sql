WITH titled AS (
  SELECT DISTINCT contact_id, title, regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+') AS words
  FROM clean_contacts WHERE contact_id IS NOT NULL AND len(words) > 0
), hits AS (
  SELECT contact_id, title, word, len(words) AS length, count(*) AS f,
    count(*) OVER (PARTITION BY word) AS n
  FROM (SELECT *, unnest(words) AS word FROM titled)
  WHERE word IN ('deputy', 'finance', 'director')
  GROUP BY contact_id, title, word, words
), scored AS (
  SELECT contact_id, title, sum(
    ln(1 + ((SELECT count(*) FROM titled) - n + 0.5) / (n + 0.5))
    * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(words)) FROM titled)))
  ) AS score
  FROM hits GROUP BY contact_id, title
)
SELECT (row_number() OVER (ORDER BY round(score, 6) DESC, contact_id, title))::INT AS result_no, *
FROM scored QUALIFY result_no <= 100
