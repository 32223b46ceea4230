-- The part of the quality verdicts that needs no model.
WITH windows AS (
  SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
    unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS phrase
  FROM document_words
), repeats AS (
  SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
  FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
    range(5) steps (step)
  GROUP BY doc_id
)
SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM (
  SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[ \t-\r]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_repeat_words, 0) AS n_repeat_words
  FROM (
    SELECT *, [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^ \t-\r]')] AS lines
    FROM document_words
  ) LEFT JOIN repeats USING (doc_id)
)
