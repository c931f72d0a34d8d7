-- Per owner in the latest run, signed hits in landing order up to the first outside the window.
WITH run AS (
  SELECT max(load_date) AS d,
         CAST(epoch(timezone('America/Los_Angeles', strptime(max(load_date), '%Y%m%d'))) AS BIGINT) AS end_s
  FROM search_hits
), r AS (
  SELECT DISTINCT h.* FROM search_hits h, run
  WHERE h.load_date = run.d AND coalesce(h.status, 'signed') = 'signed'
), t AS (
  SELECT requested_owner, id, page, pos,
         CASE WHEN regexp_full_match(trim(updated, ' '), '[0-9]+') THEN TRY_CAST(trim(updated, ' ') AS BIGINT) END AS updated
  FROM r
), k AS (
  SELECT t.*, coalesce(t.updated > run.end_s - 604800 AND t.updated < run.end_s, false) AS ok FROM t, run
)
SELECT requested_owner, id, page, pos, updated FROM k
QUALIFY min(CASE WHEN ok THEN 1 ELSE 0 END) OVER (
  PARTITION BY requested_owner ORDER BY page, pos, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = 1
