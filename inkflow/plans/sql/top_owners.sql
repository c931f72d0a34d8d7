-- The ten owners with the most signed documents, ties by user_id.
WITH latest AS (
  SELECT *, CASE WHEN regexp_full_match(trim(updated, ' '), '[0-9]+') THEN TRY_CAST(trim(updated, ' ') AS BIGINT) END AS u
  FROM search_hits
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY u DESC NULLS LAST, fetched_at DESC, load_date, page, pos,
           user_id, owner, document_name, original_filename, created, status, requested_owner) = 1
),
counts AS (
  SELECT user_id, count(id) AS n FROM latest
  WHERE coalesce(status, 'signed') = 'signed' AND user_id IS NOT NULL GROUP BY 1
)
SELECT user_id, n, CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank
FROM counts QUALIFY rank <= 10
