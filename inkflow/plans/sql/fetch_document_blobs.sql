-- Each searched document's downloaded bytes, or why there are none.
SELECT h.id,
  CASE WHEN b.doc_id IS NOT NULL THEN coalesce(octet_length(b.content), 0) END AS bytes,
  CASE WHEN b.doc_id IS NOT NULL THEN md5(coalesce(b.content, ''::BLOB)) END AS md5,
  CASE WHEN b.doc_id IS NULL THEN 'missing'
       WHEN b.http_status IS NOT NULL AND b.http_status <> 200 THEN 'http ' || b.http_status
       WHEN coalesce(octet_length(b.content), 0) = 0 THEN 'empty' END AS error
FROM (SELECT DISTINCT id FROM search_hits) h LEFT JOIN blobs b ON b.doc_id = h.id
