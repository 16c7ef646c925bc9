WITH items AS (
  SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM benchmark
), shingles AS (
  SELECT DISTINCT item_id, words, ' ' || array_to_string(words[place:place + 4], ' ') || ' ' AS shingle
  FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS place FROM items)
  WHERE len(words) >= 3
), texts AS MATERIALIZED (
  SELECT doc_id, ' ' || regexp_replace(lower(text), '[^\pL\pM\pN]+', ' ', 'g') || ' ' AS spaced
  FROM documents
), sized AS MATERIALIZED (
  SELECT item_id, hash(words) AS wording, shingle, count(*) OVER (PARTITION BY item_id, words) AS size
  FROM shingles
)
SELECT doc_id, item_id, size AS n_shingles, count(*) AS n_shared, count(*) / size AS containment
FROM texts JOIN sized ON contains(spaced, shingle)
GROUP BY doc_id, item_id, wording, size
HAVING 5 * count(*) >= 4 * size
