-- Manifest rows with unreadable times or no usable key, one row per reason.
WITH p AS (
  SELECT dataloader, id, s3_id,
    CASE WHEN regexp_full_match(created, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(created, '%m-%d-%Y %H:%M:%S') END AS c,
    CASE WHEN regexp_full_match(updated, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(updated, '%m-%d-%Y %H:%M:%S') END AS u
  FROM manifests
)
SELECT dataloader, id, 'bad created' AS reason FROM p WHERE c IS NULL
UNION ALL SELECT dataloader, id, 'bad updated' FROM p WHERE u IS NULL
UNION ALL SELECT dataloader, id, 'no key' FROM p WHERE s3_id IS NULL
UNION ALL SELECT dataloader, id, 'bad key' FROM p
  WHERE s3_id IS NOT NULL AND (NOT starts_with(s3_id, 'contracts/') OR list_contains(string_split(s3_id, '/'), '..'))
