-- Signed documents with their owner's standing in the latest snapshot up to the day of signing.
WITH latest AS (
  SELECT *, CASE WHEN regexp_full_match(trim(updated, ' '), '[0-9]+') THEN TRY_CAST(trim(updated, ' ') AS BIGINT) END AS u
  FROM search_hits
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY u DESC NULLS LAST, fetched_at DESC, load_date, page, pos,
           user_id, owner, document_name, original_filename, created, status, requested_owner) = 1
), documents AS (
  SELECT id, user_id, CAST(timezone('America/Los_Angeles', to_timestamp(u)) AS DATE) AS signed_on
  FROM latest WHERE coalesce(status, 'signed') = 'signed' AND u IS NOT NULL
), records AS (
  SELECT load_date, unnest(json_extract(body, '$.data[*]')) AS r FROM member_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
), dated AS (
  SELECT id, dataloader AS as_of, status, subscription_status, subscription_type FROM user_dim
  UNION SELECT id, dataloader, nullif(status, ''), nullif(subscription_status, ''), nullif(subscription_type, '') FROM user_csv
  UNION SELECT r->>'id', load_date, r->>'status', r->'subscription'->>'status', r->'subscription'->>'type' FROM records
), clear AS (
  SELECT * FROM dated QUALIFY count(*) OVER (PARTITION BY id, as_of) = 1
)
SELECT d.id, d.user_id, d.signed_on, c.as_of, c.status, c.subscription_status, c.subscription_type
FROM documents d LEFT JOIN clear c ON c.id = d.user_id AND c.as_of <= strftime(d.signed_on, '%Y%m%d')
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY c.as_of DESC NULLS LAST) = 1
