WITH RECURSIVE shingles AS (
  SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
  FROM (
    SELECT DISTINCT doc_id, unnest([
      array_to_string(lowered[i:i + 4], ' ') FOR i IN range(1, greatest(len(lowered) - 3, 2))
    ]) AS shingle
    FROM document_words WHERE len(lowered) > 0
  )
), links AS (
  SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable AS (
  SELECT doc_id, doc_id AS other FROM documents
  UNION
  SELECT r.doc_id, l.other FROM reachable r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
  min(other) AS component_id,
  (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id AND l.other <> r.doc_id) AS n_links
FROM reachable r GROUP BY doc_id
