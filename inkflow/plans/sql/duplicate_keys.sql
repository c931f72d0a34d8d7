-- Per date, ids null or on several rows, with the number of distinct rows.
WITH r AS (SELECT *, count(*) AS c FROM manifests GROUP BY ALL)
SELECT dataloader, id, sum(c)::BIGINT AS rows, count(*) AS distinct_rows
FROM r GROUP BY dataloader, id
HAVING id IS NULL OR sum(c) > 1
