-- Landed hits with typed epochs and the implied status.
SELECT id, user_id, owner, document_name, original_filename,
       CASE WHEN regexp_full_match(trim(created, ' '), '[0-9]+') THEN TRY_CAST(trim(created, ' ') AS BIGINT) END AS created,
       CASE WHEN regexp_full_match(trim(updated, ' '), '[0-9]+') THEN TRY_CAST(trim(updated, ' ') AS BIGINT) END AS updated,
       coalesce(status, 'signed') AS status, requested_owner, page, pos, fetched_at, load_date
FROM search_hits
