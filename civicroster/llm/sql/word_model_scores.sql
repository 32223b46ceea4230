-- The add-one word model that the language model is compared with. The end is the empty word.
WITH tokens AS (
  SELECT doc_id, held_out, unnest(list_append(lowered, '')) AS token
  FROM document_words JOIN (
    -- CRC-32 of the id's digits: each digit is followed by eight steps of the polynomial division.
    SELECT doc_id, xor(list_reduce(
      flatten([[unicode(digit), 0, 0, 0, 0, 0, 0, 0, 0] FOR digit IN split(doc_id::TEXT, '')])::BIGINT[],
      lambda crc, code: if(code > 0, xor(crc, code), xor(crc >> 1, (crc & 1) * 3988292384)),
      4294967295), 4294967295) % 7 = 2 AS held_out
    FROM documents
  ) USING (doc_id)
), counts AS (
  SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
  sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token),
  (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
GROUP BY ALL
