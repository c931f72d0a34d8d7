-- User rows the latest extraction no longer returns.
WITH valid_pages AS (
  SELECT * FROM member_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
), recs AS (
  SELECT load_date, unnest(json_extract(body, '$.data[*]')) AS r FROM valid_pages
)
SELECT id, email, dataloader FROM user_dim
WHERE id NOT IN (SELECT r->>'id' FROM recs
                 WHERE load_date = (SELECT max(load_date) FROM member_pages) AND r->>'id' IS NOT NULL)
