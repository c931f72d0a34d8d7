-- Per extraction date: pages expected, landed, missing, landed twice, and invalid bodies.
WITH env AS (
  SELECT load_date, page,
    coalesce(json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY', false) AS valid,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
         THEN TRY_CAST(json_extract_string(body, '$.meta.pagination.total_pages') AS INTEGER) END AS total
  FROM member_pages
), d AS (
  SELECT load_date, max(total) FILTER (WHERE valid) AS expected, count(*) FILTER (WHERE NOT valid) AS invalid
  FROM env GROUP BY 1
), p AS (
  SELECT load_date, page, count(*) AS copies FROM env GROUP BY 1, 2
)
SELECT d.load_date, d.expected, count(DISTINCT p.page) AS landed,
  d.expected - count(DISTINCT p.page) FILTER (WHERE p.page BETWEEN 1 AND d.expected) AS missing,
  count(*) FILTER (WHERE p.copies > 1) AS repeated, d.invalid
FROM d JOIN p USING (load_date)
GROUP BY d.load_date, d.expected, d.invalid
