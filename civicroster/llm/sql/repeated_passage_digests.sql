WITH numbered AS (
  SELECT doc_id, len(words) AS n, unnest(range(len(words))) AS place, unnest(words) AS word
  FROM document_words
), phrases AS (
  SELECT *, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS phrase
  FROM numbered
), starts AS (
  SELECT *, place + 20 <= n
    AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeats
  FROM phrases
), judged AS (
  SELECT doc_id, place, word,
    bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
  FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
