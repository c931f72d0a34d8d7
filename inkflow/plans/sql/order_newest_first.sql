-- The latest run's documents per owner, most recently updated first.
WITH p AS (
  SELECT requested_owner, id,
         max(CASE WHEN regexp_full_match(trim(updated, ' '), '[0-9]+') THEN TRY_CAST(trim(updated, ' ') AS BIGINT) END) AS updated
  FROM search_hits WHERE load_date = (SELECT max(load_date) FROM search_hits)
  GROUP BY 1, 2
)
SELECT requested_owner, id, updated,
       CAST(row_number() OVER (PARTITION BY requested_owner ORDER BY updated DESC NULLS LAST, id) AS INTEGER) AS position
FROM p
