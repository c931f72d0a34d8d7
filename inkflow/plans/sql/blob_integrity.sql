-- Every downloaded blob classified as a usable PDF or not (checked on the hex form of its bytes).
SELECT doc_id, coalesce(octet_length(content), 0) AS bytes,
  CASE WHEN http_status IS NOT NULL AND http_status <> 200 THEN 'http'
       WHEN coalesce(octet_length(content), 0) = 0 THEN 'empty'
       WHEN left(hex(content), 10) <> '255044462D' THEN 'not pdf'
       WHEN right(regexp_replace(hex(content), '(20|0D|0A)+$', ''), 10) <> '2525454F46' THEN 'truncated'
       ELSE 'ok' END AS status
FROM blobs
