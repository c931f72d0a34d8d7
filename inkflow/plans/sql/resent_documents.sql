-- Owners with one document name signed as several distinct documents.
WITH s AS (
  SELECT user_id, document_name, id,
         CASE WHEN regexp_full_match(trim(updated, ' '), '[0-9]+') THEN TRY_CAST(trim(updated, ' ') AS BIGINT) END AS u
  FROM search_hits
  WHERE coalesce(status, 'signed') = 'signed' AND user_id IS NOT NULL AND document_name IS NOT NULL
)
SELECT user_id, document_name, count(DISTINCT id) AS n, min(u) AS first_updated, max(u) AS last_updated
FROM s GROUP BY 1, 2 HAVING count(DISTINCT id) >= 2
