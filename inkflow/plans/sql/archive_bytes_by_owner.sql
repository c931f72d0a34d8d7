-- Per owner: signed documents, those with a usable PDF, their bytes, and those without a blob.
WITH latest AS (
  SELECT *, CASE WHEN regexp_full_match(trim(updated, ' '), '[0-9]+') THEN TRY_CAST(trim(updated, ' ') AS BIGINT) END AS u
  FROM search_hits
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY u DESC NULLS LAST, fetched_at DESC, load_date, page, pos,
           user_id, owner, document_name, original_filename, created, status, requested_owner) = 1
), b AS (
  SELECT doc_id, coalesce(octet_length(content), 0) AS size,
    NOT (http_status IS NOT NULL AND http_status <> 200) AND coalesce(octet_length(content), 0) > 0
      AND left(hex(content), 10) = '255044462D'
      AND right(regexp_replace(hex(content), '(20|0D|0A)+$', ''), 10) = '2525454F46' AS usable
  FROM blobs
)
SELECT l.user_id, count(l.id) AS documents, count(*) FILTER (WHERE b.usable) AS usable,
  CAST(coalesce(sum(b.size) FILTER (WHERE b.usable), 0) AS BIGINT) AS bytes,
  count(*) FILTER (WHERE b.doc_id IS NULL) AS missing
FROM latest l LEFT JOIN b ON b.doc_id = l.id
WHERE coalesce(l.status, 'signed') = 'signed' AND l.user_id IS NOT NULL
GROUP BY 1
