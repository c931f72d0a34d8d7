-- Signed documents (latest landing per id) and distinct owners per Pacific day of signing.
WITH latest AS (
  SELECT *, CASE WHEN regexp_full_match(trim(updated, ' '), '[0-9]+') THEN TRY_CAST(trim(updated, ' ') AS BIGINT) END AS u
  FROM search_hits
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY u DESC NULLS LAST, fetched_at DESC, load_date, page, pos,
           user_id, owner, document_name, original_filename, created, status, requested_owner) = 1
)
SELECT CAST(timezone('America/Los_Angeles', to_timestamp(u)) AS DATE) AS day,
       count(id) AS documents, count(DISTINCT user_id) AS owners
FROM latest
WHERE coalesce(status, 'signed') = 'signed' AND u IS NOT NULL
GROUP BY 1
