-- The latest run's newest-first documents per owner cut into pages of 30.
WITH p AS (
  SELECT requested_owner, id,
         max(CASE WHEN regexp_full_match(trim(updated, ' '), '[0-9]+') THEN TRY_CAST(trim(updated, ' ') AS BIGINT) END) AS updated
  FROM search_hits WHERE load_date = (SELECT max(load_date) FROM search_hits)
  GROUP BY 1, 2
), r AS (
  SELECT requested_owner, id,
         row_number() OVER (PARTITION BY requested_owner ORDER BY updated DESC NULLS LAST, id) AS position
  FROM p
)
SELECT requested_owner, id, CAST((position - 1) // 30 + 1 AS INTEGER) AS page,
       CAST((position - 1) % 30 + 1 AS INTEGER) AS slot
FROM r
