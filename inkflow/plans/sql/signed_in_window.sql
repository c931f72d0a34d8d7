-- The latest run's signed hits strictly inside the 7 days before its Pacific midnight.
WITH run AS (
  SELECT max(load_date) AS d,
         CAST(epoch(timezone('America/Los_Angeles', strptime(max(load_date), '%Y%m%d'))) AS BIGINT) AS end_s
  FROM search_hits
), h AS (
  SELECT id, requested_owner,
         CASE WHEN regexp_full_match(trim(updated, ' '), '[0-9]+') THEN TRY_CAST(trim(updated, ' ') AS BIGINT) END AS updated
  FROM search_hits, run
  WHERE load_date = run.d AND coalesce(status, 'signed') = 'signed'
)
SELECT h.id, h.requested_owner, h.updated FROM h, run
WHERE h.updated > run.end_s - 604800 AND h.updated < run.end_s
