-- The latest run's hit rows searched for an owner exportable in the latest extraction at or before it.
WITH run AS (SELECT max(load_date) AS d FROM search_hits),
snap AS (SELECT max(load_date) AS s FROM member_pages WHERE load_date <= (SELECT d FROM run)),
valid_pages AS (
  SELECT * FROM member_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
), recs AS (
  SELECT load_date, unnest(json_extract(body, '$.data[*]')) AS r FROM valid_pages
), owners AS (
  SELECT DISTINCT r->>'email' AS email FROM recs
  WHERE load_date = (SELECT s FROM snap) AND r->>'email' IN (SELECT email FROM allow_list WHERE email IS NOT NULL)
)
SELECT id, requested_owner, page, pos FROM search_hits
WHERE load_date = (SELECT d FROM run) AND requested_owner IN (SELECT email FROM owners)
