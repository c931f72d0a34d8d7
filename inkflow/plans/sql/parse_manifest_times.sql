-- Manifest wall-clock text read strictly as MM-dd-yyyy HH:mm:ss.
SELECT id, dataloader,
  CASE WHEN regexp_full_match(created, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(created, '%m-%d-%Y %H:%M:%S') END AS created_ts,
  CASE WHEN regexp_full_match(updated, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(updated, '%m-%d-%Y %H:%M:%S') END AS updated_ts
FROM manifests
