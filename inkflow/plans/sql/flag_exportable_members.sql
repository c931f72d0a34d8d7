-- Each (load_date, id, email) of the member records, flagged when the email is listed exactly.
WITH valid_pages AS (
  SELECT * FROM member_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
), recs AS (
  SELECT load_date, unnest(json_extract(body, '$.data[*]')) AS r FROM valid_pages
)
SELECT DISTINCT load_date, r->>'id' AS id, r->>'email' AS email,
  coalesce(r->>'email' IN (SELECT email FROM allow_list WHERE email IS NOT NULL), false) AS toexport
FROM recs
