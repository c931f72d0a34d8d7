-- Distinct hit epochs as Pacific wall clock and its text forms.
WITH e AS (
  SELECT DISTINCT x AS epoch FROM (
    SELECT CASE WHEN regexp_full_match(trim(created, ' '), '[0-9]+') THEN TRY_CAST(trim(created, ' ') AS BIGINT) END AS x FROM search_hits
    UNION ALL
    SELECT CASE WHEN regexp_full_match(trim(updated, ' '), '[0-9]+') THEN TRY_CAST(trim(updated, ' ') AS BIGINT) END FROM search_hits
  ) WHERE x IS NOT NULL
), l AS (
  SELECT epoch, timezone('America/Los_Angeles', to_timestamp(epoch)) AS local FROM e
)
SELECT epoch, local, strftime(local, '%m-%d-%Y %H:%M:%S') AS manifest_text,
       strftime(local, '%m-%d-%YT%H-%M-%S') AS key_text, strftime(local, '%Y%m%d') AS day_key
FROM l
