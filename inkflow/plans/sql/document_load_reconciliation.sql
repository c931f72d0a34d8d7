-- Per manifest date: what a load would do and what blocks it.
WITH variants AS (
  SELECT dataloader, id, count(*) AS n FROM (SELECT DISTINCT * FROM manifests) GROUP BY 1, 2
), orphans AS (
  SELECT DISTINCT dataloader, id FROM manifests
  WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM user_dim)
), totals AS (
  SELECT dataloader, count(*) AS rows FROM manifests GROUP BY 1
), per_date AS (
  SELECT v.dataloader,
         count(v.id) AS ids,
         count(v.id) FILTER (WHERE v.id IN (SELECT id FROM document_dim)) AS stored,
         count(v.id) FILTER (WHERE v.id NOT IN (SELECT id FROM document_dim)) AS new_ids,
         count(v.id) FILTER (WHERE v.n > 1) AS key_violations,
         count(o.id) AS owner_violations
  FROM variants v LEFT JOIN orphans o ON o.dataloader = v.dataloader AND o.id = v.id
  GROUP BY 1
)
SELECT p.dataloader, t.rows, p.ids, p.stored, p.new_ids, p.key_violations, p.owner_violations,
       p.key_violations = 0 AND p.owner_violations = 0 AS loadable
FROM per_date p JOIN totals t USING (dataloader)
