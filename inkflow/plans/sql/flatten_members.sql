-- Typed user columns of every extraction's member records, identical rows once.
WITH valid_pages AS (
  SELECT * FROM member_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
), recs AS (
  SELECT load_date, unnest(json_extract(body, '$.data[*]')) AS r FROM valid_pages
), flat AS (
  SELECT load_date, r->>'id' AS id, r->>'full_name' AS full_name, r->>'email' AS email, r->>'status' AS status,
    coalesce(CASE WHEN regexp_full_match(trim(r->'last_login'->>'last_login', ' '), '-?[0-9]+')
                  THEN TRY_CAST(trim(r->'last_login'->>'last_login', ' ') AS BIGINT) END, 0) AS last_login,
    r->>'access_rights' AS access_rights,
    CASE lower(r->>'banned') WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' END AS banned,
    CASE WHEN json_type(r, '$.last_login') = 'OBJECT' THEN r->'last_login'->>'ip' END AS ip,
    CASE WHEN json_type(r, '$.last_login') = 'OBJECT' THEN r->'last_login'->>'application' END AS application,
    coalesce(CASE WHEN regexp_full_match(trim(r->'last_login'->>'created_at', ' '), '-?[0-9]+')
                  THEN TRY_CAST(trim(r->'last_login'->>'created_at', ' ') AS BIGINT) END,
             CASE WHEN regexp_full_match(trim(r->>'created_at', ' '), '-?[0-9]+')
                  THEN TRY_CAST(trim(r->>'created_at', ' ') AS BIGINT) END, 0) AS created_at,
    r->'subscription'->>'status' AS subscription_status, r->'subscription'->>'type' AS subscription_type,
    json_type(r, '$.last_login') = 'OBJECT' AS has_login
  FROM recs
), typed AS (
  SELECT load_date, id, full_name, email, status, last_login, access_rights, banned, ip, application, created_at,
    subscription_status, subscription_type,
    CASE WHEN has_login AND last_login <> 0 THEN to_timestamp(last_login) END AS last_login_datetime,
    CASE WHEN has_login AND created_at <> 0 THEN to_timestamp(created_at) END AS created_at_datetime
  FROM flat
)
SELECT DISTINCT * FROM typed
