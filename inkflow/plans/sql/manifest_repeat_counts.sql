-- Re-exports of each document across manifest dates.
SELECT id, count(DISTINCT dataloader) AS dates, min(dataloader) AS first_date,
       max(dataloader) AS last_date, count(DISTINCT updated) AS versions, count(*) AS rows
FROM manifests GROUP BY id
