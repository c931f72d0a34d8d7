-- Emails flagged for export in the latest extraction.
WITH valid_pages AS (
  SELECT * FROM member_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
), recs AS (
  SELECT load_date, unnest(json_extract(body, '$.data[*]')) AS r FROM valid_pages
)
SELECT DISTINCT r->>'email' AS email FROM recs
WHERE load_date = (SELECT max(load_date) FROM member_pages)
  AND r->>'email' IN (SELECT email FROM allow_list WHERE email IS NOT NULL)
