-- Rows the latest manifest date appends to the document table; none when a check fails.
WITH run AS (
  SELECT max(dataloader) AS d FROM manifests
), r AS (
  SELECT DISTINCT id, owner_id, document_name, created, updated, original_filename, s3_id
  FROM manifests WHERE dataloader = (SELECT d FROM run) AND id NOT IN (SELECT id FROM document_dim)
), blocked AS (
  SELECT (SELECT count(*) FROM (SELECT id FROM r GROUP BY id HAVING count(*) > 1))
       + (SELECT count(*) FROM r WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM user_dim)) > 0 AS b
)
SELECT id, owner_id, document_name,
  CASE WHEN regexp_full_match(created, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(created, '%m-%d-%Y %H:%M:%S') END AS created,
  CASE WHEN regexp_full_match(updated, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(updated, '%m-%d-%Y %H:%M:%S') END AS updated,
  timezone('America/Los_Angeles', strptime((SELECT d FROM run), '%Y%m%d')) AS added,
  original_filename, s3_id
FROM r
WHERE NOT (SELECT b FROM blocked)
