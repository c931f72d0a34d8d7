-- Allow-list entries matching a member of the latest extraction exactly, loosely, or not at all.
WITH valid_pages AS (
  SELECT * FROM member_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
), recs AS (
  SELECT load_date, unnest(json_extract(body, '$.data[*]')) AS r FROM valid_pages
), members AS (
  SELECT DISTINCT r->>'id' AS id, r->>'email' AS email FROM recs
  WHERE load_date = (SELECT max(load_date) FROM member_pages) AND r->>'email' IS NOT NULL
), entries AS (
  SELECT DISTINCT email FROM allow_list WHERE email IS NOT NULL
), exact AS (
  SELECT e.email, min(m.id) AS id FROM entries e JOIN members m ON m.email = e.email GROUP BY 1
), loose AS (
  SELECT e.email, min(m.id) AS id FROM entries e
  JOIN members m ON lower(trim(m.email)) = lower(trim(e.email)) GROUP BY 1
)
SELECT e.email,
  CASE WHEN x.id IS NOT NULL THEN 'exact' WHEN l.id IS NOT NULL THEN 'loose' ELSE 'none' END AS match,
  coalesce(x.id, l.id) AS member_id
FROM entries e LEFT JOIN exact x ON x.email = e.email LEFT JOIN loose l ON l.email = e.email
