-- Members per snapshot date, with those who joined and left since the previous snapshot.
WITH valid_pages AS (
  SELECT * FROM member_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
), recs AS (
  SELECT load_date, unnest(json_extract(body, '$.data[*]')) AS r FROM valid_pages
), ids AS (
  SELECT DISTINCT dataloader AS snapshot, nullif(id, '') AS id FROM user_csv
  UNION SELECT DISTINCT load_date, r->>'id' FROM recs
), dates AS (
  SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS i
  FROM (SELECT dataloader AS snapshot FROM user_csv UNION SELECT load_date FROM member_pages)
), x AS (
  SELECT d.i, ids.id FROM ids JOIN dates d USING (snapshot) WHERE ids.id IS NOT NULL
)
SELECT d.snapshot,
  (SELECT count(*) FROM x WHERE x.i = d.i) AS members,
  CASE WHEN d.i > 1 THEN (SELECT count(*) FROM x c WHERE c.i = d.i
                          AND c.id NOT IN (SELECT p.id FROM x p WHERE p.i = d.i - 1)) END AS joined,
  CASE WHEN d.i > 1 THEN (SELECT count(*) FROM x p WHERE p.i = d.i - 1
                          AND p.id NOT IN (SELECT c.id FROM x c WHERE c.i = d.i)) END AS "left"
FROM dates d
