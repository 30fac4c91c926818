"""Expected SQL (DuckDB) for the corpus queries whose results SQL can state exactly."""

EXACT_DOCUMENT_COPIES = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS digest
  FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER w AS kept, digest AS text_sha256
FROM d WINDOW w AS (PARTITION BY digest)
"""
