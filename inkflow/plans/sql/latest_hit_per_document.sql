-- One current row per document among repeated landings.
WITH latest AS (
  SELECT *, CASE WHEN regexp_full_match(trim(updated, ' '), '[0-9]+') THEN TRY_CAST(trim(updated, ' ') AS BIGINT) END AS u
  FROM search_hits
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY u DESC NULLS LAST, fetched_at DESC, load_date, page, pos,
           user_id, owner, document_name, original_filename, created, status, requested_owner) = 1
)
SELECT id, user_id, owner, document_name, u AS updated, coalesce(status, 'signed') AS status,
       load_date, fetched_at
FROM latest
