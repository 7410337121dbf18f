WITH docs AS (
  SELECT doc_id, coalesce(max(text), '') AS text
  FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM docs WINDOW same AS (PARTITION BY text)
