-- Ids that block the load of their manifest date, with the columns or owners at fault.
WITH r AS (
  SELECT DISTINCT * FROM manifests WHERE id NOT IN (SELECT id FROM document_dim)
), cells AS (
  SELECT dataloader, id, unnest([
    {'c': 'created', 'v': created}, {'c': 'document_name', 'v': document_name},
    {'c': 'original_filename', 'v': original_filename}, {'c': 'owner_id', 'v': owner_id},
    {'c': 's3_id', 'v': s3_id}, {'c': 'updated', 'v': updated}]) AS cell
  FROM r
), differing AS (
  SELECT dataloader, id, cell.c AS c FROM cells GROUP BY ALL
  HAVING count(DISTINCT cell.v) + CAST(bool_or(cell.v IS NULL) AS INTEGER) > 1
)
SELECT dataloader, id, 'different rows' AS reason, list(c ORDER BY c) AS details
FROM differing GROUP BY dataloader, id
UNION ALL
SELECT dataloader, id, 'unknown owner', list(DISTINCT owner_id ORDER BY owner_id)
FROM r WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM user_dim)
GROUP BY dataloader, id
