-- Versions of each member's descriptive attributes across all snapshots, with validity ranges.
WITH valid_pages AS (
  SELECT * FROM member_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
), recs AS (
  SELECT load_date, unnest(json_extract(body, '$.data[*]')) AS r FROM valid_pages
), rows AS (
  SELECT DISTINCT dataloader AS snapshot, nullif(id, '') AS id, nullif(full_name, '') AS full_name,
    nullif(email, '') AS email, nullif(status, '') AS status, nullif(access_rights, '') AS access_rights,
    nullif(banned, '') AS banned, nullif(subscription_status, '') AS subscription_status,
    nullif(subscription_type, '') AS subscription_type
  FROM user_csv
  UNION
  SELECT DISTINCT load_date, r->>'id', r->>'full_name', r->>'email', r->>'status', r->>'access_rights',
    CASE lower(r->>'banned') WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' END,
    r->'subscription'->>'status', r->'subscription'->>'type'
  FROM recs
), bad AS (
  SELECT DISTINCT id FROM rows WHERE id IS NOT NULL GROUP BY snapshot, id HAVING count(*) > 1
), dates AS (
  SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS i
  FROM (SELECT dataloader AS snapshot FROM user_csv UNION SELECT load_date FROM member_pages)
), g AS (
  SELECT r.*, d.i, struct_pack(full_name, email, status, access_rights, banned, subscription_status, subscription_type) AS v
  FROM rows r JOIN dates d USING (snapshot)
  WHERE r.id IS NOT NULL AND r.id NOT IN (SELECT id FROM bad)
), w AS (
  SELECT *, lag(i) OVER (PARTITION BY id ORDER BY i) AS pi, lag(v) OVER (PARTITION BY id ORDER BY i) AS pv FROM g
), m AS (
  SELECT *, sum(CASE WHEN pi IS NULL OR pi <> i - 1 OR pv IS DISTINCT FROM v THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY i ROWS UNBOUNDED PRECEDING) AS ver
  FROM w
), vv AS (
  SELECT id, ver, min(i) AS fi, max(i) AS li, any_value(v) AS v FROM m GROUP BY id, ver
)
SELECT id, f.snapshot AS valid_from, t.snapshot AS valid_to,
  v.full_name, v.email, v.status, v.access_rights, v.banned, v.subscription_status, v.subscription_type
FROM vv JOIN dates f ON f.i = vv.fi LEFT JOIN dates t ON t.i = vv.li + 1
