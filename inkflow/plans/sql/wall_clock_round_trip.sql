-- Stored update times as manifest text, parsed back, and the earliest instant they name.
WITH u AS (
  SELECT DISTINCT updated FROM document_dim WHERE updated IS NOT NULL
), c AS (
  SELECT updated, strftime(updated, '%m-%d-%Y %H:%M:%S') AS text,
         CAST(epoch(timezone('America/Los_Angeles', updated)) AS BIGINT) AS guess
  FROM u
)
SELECT updated, text, try_strptime(text, '%m-%d-%Y %H:%M:%S') AS parsed,
  CASE WHEN timezone('America/Los_Angeles', to_timestamp(guess - 3600)) = updated THEN guess - 3600
       WHEN timezone('America/Los_Angeles', to_timestamp(guess)) = updated THEN guess END AS instant_seconds,
  try_strptime(text, '%m-%d-%Y %H:%M:%S') = updated AS same
FROM c
