-- One nested member record per element of every valid page's data array, with its 1-based position.
WITH valid_pages AS (
  SELECT * FROM member_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
), recs AS (
  SELECT load_date, page, fetched_at,
    unnest(json_extract(body, '$.data[*]')) AS r,
    unnest(range(1, CAST(json_array_length(body, '$.data') AS BIGINT) + 1)) AS pos
  FROM valid_pages
)
SELECT load_date, page, fetched_at, CAST(pos AS INTEGER) AS pos,
  r->>'id' AS id, r->>'full_name' AS full_name, r->>'email' AS email, r->>'status' AS status,
  r->>'access_rights' AS access_rights,
  CASE lower(r->>'banned') WHEN 'true' THEN true WHEN 'false' THEN false END AS banned,
  CASE WHEN regexp_full_match(trim(r->>'created_at', ' '), '-?[0-9]+') THEN TRY_CAST(trim(r->>'created_at', ' ') AS BIGINT) END AS created_at,
  CASE WHEN json_type(r, '$.last_login') = 'OBJECT' THEN struct_pack(
    last_login := CASE WHEN regexp_full_match(trim(r->'last_login'->>'last_login', ' '), '-?[0-9]+')
                       THEN TRY_CAST(trim(r->'last_login'->>'last_login', ' ') AS BIGINT) END,
    created_at := CASE WHEN regexp_full_match(trim(r->'last_login'->>'created_at', ' '), '-?[0-9]+')
                       THEN TRY_CAST(trim(r->'last_login'->>'created_at', ' ') AS BIGINT) END,
    ip := r->'last_login'->>'ip', application := r->'last_login'->>'application',
    user_agent := r->'last_login'->>'user_agent') END AS last_login,
  CASE WHEN json_type(r, '$.subscription') = 'OBJECT' THEN struct_pack(
    status := r->'subscription'->>'status', type := r->'subscription'->>'type') END AS subscription,
  r->>'locale' AS locale
FROM recs
