-- Flagged user rows no longer listed, or absent from the latest extraction.
WITH valid_pages AS (
  SELECT * FROM member_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
), recs AS (
  SELECT load_date, unnest(json_extract(body, '$.data[*]')) AS r FROM valid_pages
)
SELECT id, email, 'not listed' AS reason FROM user_dim
WHERE toexport AND (email IS NULL OR email NOT IN (SELECT email FROM allow_list WHERE email IS NOT NULL))
UNION ALL
SELECT id, email, 'departed' FROM user_dim
WHERE toexport AND id NOT IN (SELECT r->>'id' FROM recs
                              WHERE load_date = (SELECT max(load_date) FROM member_pages) AND r->>'id' IS NOT NULL)
