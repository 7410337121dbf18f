WITH docs AS (
  SELECT doc_id, regexp_extract_all(coalesce(max(text), ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id
), words AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
  FROM docs
), windows AS (
  SELECT doc_id, place, n, string_agg(word, ' ') OVER (
           PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS phrase
  FROM words
), repeats AS (
  SELECT doc_id, place FROM windows WHERE place + 19 <= n
  QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1
), covered AS (
  SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeats
), kept AS (
  SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
  FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
