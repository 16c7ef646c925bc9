WITH RECURSIVE tokenised AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), positioned AS (
  SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM tokenised
), shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id,
    concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
  FROM positioned
  WINDOW w AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
  SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
  SELECT src, dst
  FROM (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
  ) JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
  WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY ALL
