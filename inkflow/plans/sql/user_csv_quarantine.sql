-- Non-empty CSV cells that do not cast to their target type.
WITH cells AS (
  SELECT dataloader, id, 'last_login' AS "column", last_login AS value,
         CASE WHEN regexp_full_match(trim(last_login, ' '), '-?[0-9]+') THEN TRY_CAST(trim(last_login, ' ') AS BIGINT) END IS NULL AS bad
  FROM user_csv
  UNION ALL
  SELECT dataloader, id, 'created_at', created_at,
         CASE WHEN regexp_full_match(trim(created_at, ' '), '-?[0-9]+') THEN TRY_CAST(trim(created_at, ' ') AS BIGINT) END IS NULL
  FROM user_csv
  UNION ALL
  SELECT dataloader, id, 'last_login_datetime', last_login_datetime,
         CASE WHEN regexp_full_match(last_login_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
              THEN try_strptime(last_login_datetime, '%Y-%m-%d %H:%M:%S%z') END IS NULL
  FROM user_csv
  UNION ALL
  SELECT dataloader, id, 'created_at_datetime', created_at_datetime,
         CASE WHEN regexp_full_match(created_at_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
              THEN try_strptime(created_at_datetime, '%Y-%m-%d %H:%M:%S%z') END IS NULL
  FROM user_csv
  UNION ALL
  SELECT dataloader, id, 'toExport', toExport, lower(toExport) NOT IN ('true', 'false')
  FROM user_csv
)
SELECT dataloader, id, "column", value FROM cells
WHERE value IS NOT NULL AND value <> '' AND bad
