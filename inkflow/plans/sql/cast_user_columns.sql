-- CSV snapshot text cast to target types, null where unreadable.
SELECT nullif(id, '') AS id, nullif(dataloader, '') AS dataloader,
  CASE WHEN regexp_full_match(trim(last_login, ' '), '-?[0-9]+') THEN TRY_CAST(trim(last_login, ' ') AS BIGINT) END AS last_login,
  CASE WHEN regexp_full_match(trim(created_at, ' '), '-?[0-9]+') THEN TRY_CAST(trim(created_at, ' ') AS BIGINT) END AS created_at,
  CASE WHEN regexp_full_match(last_login_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
       THEN try_strptime(last_login_datetime, '%Y-%m-%d %H:%M:%S%z') END AS last_login_datetime,
  CASE WHEN regexp_full_match(created_at_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
       THEN try_strptime(created_at_datetime, '%Y-%m-%d %H:%M:%S%z') END AS created_at_datetime,
  CASE lower(toExport) WHEN 'true' THEN true WHEN 'false' THEN false END AS toexport
FROM user_csv
