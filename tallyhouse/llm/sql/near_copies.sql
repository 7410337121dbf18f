WITH RECURSIVE docs AS (
  SELECT doc_id, regexp_extract_all(
           translate(coalesce(max(text), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id
), words AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
  FROM docs
), shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
           PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
  FROM words QUALIFY place = 1 OR place + 4 <= n
), sizes AS (
  SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
  SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
  FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
  SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
  WHERE 100 * common >= 75 * (x.n + y.n - common)
), reachable(doc_id, other) AS (
  SELECT doc_id, doc_id FROM docs
  UNION
  SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n
