-- Each document's words as they are, and with A-Z in lower case.
SELECT doc_id, text, regexp_extract_all(text, '[^ \t-\r]+') AS words,
  regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
  ) AS lowered
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
