-- Landed hits with unusable times or owner, one row per reason.
SELECT load_date, id, page, pos, 'bad updated' AS reason FROM search_hits
WHERE NOT coalesce(regexp_full_match(trim(updated, ' '), '[0-9]+'), false)
UNION ALL
SELECT load_date, id, page, pos, 'bad created' FROM search_hits
WHERE NOT coalesce(regexp_full_match(trim(created, ' '), '[0-9]+'), false)
UNION ALL
SELECT load_date, id, page, pos, 'no owner' FROM search_hits
WHERE owner IS NULL OR user_id IS NULL
